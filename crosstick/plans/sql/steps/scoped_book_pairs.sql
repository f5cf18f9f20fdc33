-- Book pairs of each archive day (scope is the day), of all days together ('pooled') and of the stream ('live').
-- uses: book_lines
WITH kept AS (
    SELECT scope, exchange, symbol, msg_id, dt, ts_ingest_ms // 1000 * 1000 AS ts_ms
    FROM (SELECT *, unnest([dt, 'pooled']) AS scope FROM book_lines)
    QUALIFY row_number() OVER (PARTITION BY scope, exchange, symbol, ts_ms ORDER BY ts_ingest_ms, msg_id) = 1
), timely AS (
    SELECT DISTINCT exchange, symbol, msg_id, ts_ingest_ms AS ts_ms
    FROM book_lines
    WHERE epoch_ms(arrived_at) - ts_ingest_ms BETWEEN 0 AND 20000
)
SELECT scope, symbol, ts_ms, b.msg_id AS binance_msg_id, k.msg_id AS kraken_msg_id,
       greatest(b.dt, k.dt) AS last_input_dt
FROM kept b JOIN kept k USING (scope, symbol, ts_ms)
WHERE b.exchange = 'binance' AND k.exchange = 'kraken'
UNION ALL
SELECT 'live', symbol, greatest(b.ts_ms, k.ts_ms), b.msg_id, k.msg_id, NULL
FROM timely b JOIN timely k USING (symbol)
WHERE b.exchange = 'binance' AND k.exchange = 'kraken' AND abs(b.ts_ms - k.ts_ms) <= 2000
