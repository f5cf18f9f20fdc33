-- The distinct trades on either leg of each pooled depth opportunity, within 20 seconds.
-- uses: pooled_depth_results, trades_dedup
SELECT o.*, side, ts_ingest_ms AS trade_ms, price, qty
FROM pooled_depth_results o JOIN trades_dedup t USING (symbol)
WHERE exchange = if(side = 'buy', buy_exchange, sell_exchange)
  AND ts_ingest_ms // 1000 BETWEEN time_sec AND time_sec + 20
