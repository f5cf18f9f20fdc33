-- uses: trade_lines
WITH distinct_trades AS (
    SELECT DISTINCT exchange, symbol, trade_id, ts_event_ms, price, qty, side
    FROM trade_lines
    WHERE exchange IS NOT NULL AND symbol IS NOT NULL AND trade_id IS NOT NULL AND ts_ingest_ms IS NOT NULL
      AND price > 0 AND qty > 0 AND side IN ('buy', 'sell')
      AND epoch_ms(arrived_at) - ts_event_ms BETWEEN 0 AND 20000
)
SELECT exchange, symbol, ts_event_ms // 60000 * 60000 AS minute_ms, count(*) AS trades,
       sum(if(side = 'buy', qty, 0)) AS buy_qty, sum(if(side = 'sell', qty, 0)) AS sell_qty,
       sum(price * qty) / sum(qty) AS vwap
FROM distinct_trades
GROUP BY ALL
