-- Trade buckets of each archive day (scope is the day) and of all days together (scope is 'pooled').
-- uses: trade_lines
SELECT scope, symbol, exchange, ts_ingest_ms // 1000 AS time_sec, side, count(*) AS trade_count,
       if(abs(sum(t.qty)) <= 1e-9, 0, sum(t.qty)) AS qty,
       if(abs(sum(t.qty)) <= 1e-9, NULL, sum(price * t.qty) / sum(t.qty)) AS vwap
FROM (SELECT *, unnest([dt, 'pooled']) AS scope FROM trade_lines) t
WHERE symbol IS NOT NULL AND exchange IS NOT NULL AND ts_ingest_ms IS NOT NULL AND side IS NOT NULL
GROUP BY ALL
