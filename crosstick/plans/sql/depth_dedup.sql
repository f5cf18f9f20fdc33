-- uses: book_lines, ladders
SELECT exchange, symbol, ts_ingest_ms // 1000 AS time_sec, msg_id, ts_ingest_ms,
       (SELECT count(*) FROM ladders l WHERE l.msg_id = b.msg_id AND side = 'bid') AS bid_levels,
       (SELECT count(*) FROM ladders l WHERE l.msg_id = b.msg_id AND side = 'ask') AS ask_levels,
       count(*) OVER (PARTITION BY exchange, symbol, time_sec) AS copies
FROM book_lines b
WHERE exchange IS NOT NULL AND symbol IS NOT NULL AND ts_ingest_ms IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY exchange, symbol, time_sec ORDER BY ts_ingest_ms, msg_id) = 1
