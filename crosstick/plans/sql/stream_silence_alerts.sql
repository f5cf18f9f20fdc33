-- uses: timely_quotes
SELECT exchange, symbol, ts_ingest_ms AS last_seen_ms,
       lead(ts_ingest_ms) OVER (PARTITION BY exchange, symbol ORDER BY ts_ingest_ms) AS resumed_ms,
       coalesce(resumed_ms, max(ts_ingest_ms) OVER ()) - ts_ingest_ms AS silent_ms
FROM (SELECT DISTINCT exchange, symbol, ts_ingest_ms FROM timely_quotes)
QUALIFY silent_ms > 20000
