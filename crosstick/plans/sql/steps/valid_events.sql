-- The messages of the mixed feed that are no dead letters, as archived lines.
-- uses: stream_route_events
SELECT topic, msg_id, msg_key, arrived_at, strftime(epoch_ms(epoch_ms(arrived_at)), '%Y-%m-%d') AS dt,
       regexp_replace(line, '[\r\n]', '', 'g') AS line
FROM feed_lines JOIN (SELECT DISTINCT msg_id, topic FROM stream_route_events WHERE reason IS NULL) USING (msg_id)
