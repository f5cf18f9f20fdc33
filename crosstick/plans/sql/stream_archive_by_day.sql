-- uses: feed_lines
SELECT if((j->>'event_type') = 'trade', 'trades', j->>'event_type') AS dataset,
       strftime(epoch_ms(epoch_ms(arrived_at)), '%Y-%m-%d') AS dt, regexp_replace(line, '[\r\n]', '', 'g') AS line
FROM feed_lines
WHERE (j->>'event_type') IN ('bbo', 'depth', 'trade')
