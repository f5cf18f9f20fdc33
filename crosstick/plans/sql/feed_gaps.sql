-- uses: bbo_dedup
WITH quotes AS (
    SELECT * FROM bbo_dedup WHERE exchange IN ('binance', 'kraken')
), gaps AS (
    SELECT exchange, symbol, ts_ingest_ms AS from_ms,
           lead(ts_ingest_ms) OVER (PARTITION BY exchange, symbol ORDER BY ts_ingest_ms) AS to_ms,
           to_ms - from_ms AS gap_ms
    FROM quotes
    QUALIFY gap_ms > 5000
)
SELECT g.*, count(q.symbol) AS other_quotes
FROM gaps g LEFT JOIN quotes q
  ON q.symbol = g.symbol AND q.exchange != g.exchange AND ts_ingest_ms > from_ms AND ts_ingest_ms < to_ms
GROUP BY ALL
