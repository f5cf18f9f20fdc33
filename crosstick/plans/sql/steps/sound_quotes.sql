-- uses: bbo_dedup
SELECT *, ts_ingest_ms AS ts_ms, ts_ingest_ms // 1000 AS time_sec, (bid_price + ask_price) / 2 AS mid
FROM bbo_dedup
WHERE sound
