-- uses: trade_lines
SELECT exchange, symbol, trade_id, msg_id, ts_event_ms, ts_ingest_ms, price, qty, side,
       count(*) OVER (PARTITION BY exchange, symbol, trade_id) AS copies
FROM trade_lines
WHERE exchange IS NOT NULL AND symbol IS NOT NULL AND trade_id IS NOT NULL AND ts_ingest_ms IS NOT NULL
  AND price > 0 AND qty > 0 AND side IN ('buy', 'sell')
QUALIFY row_number() OVER (PARTITION BY exchange, symbol, trade_id ORDER BY msg_id) = 1
