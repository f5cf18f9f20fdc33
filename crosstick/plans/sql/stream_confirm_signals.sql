-- uses: scoped_depth_results, trade_lines
SELECT binance_msg_id, kraken_msg_id, symbol, ts_ms, direction, profit_depth_500_usdt,
       min(ts_ingest_ms) FILTER (side = 'buy' AND exchange = buy_exchange) AS first_buy_ms,
       min(ts_ingest_ms) FILTER (side = 'sell' AND exchange = sell_exchange) AS first_sell_ms
FROM scoped_depth_results JOIN trade_lines USING (symbol)
WHERE scope = 'live' AND epoch_ms(arrived_at) - ts_ingest_ms BETWEEN 0 AND 20000
  AND ts_ingest_ms // 1000 BETWEEN time_sec AND time_sec + 20
GROUP BY ALL
HAVING first_buy_ms IS NOT NULL AND first_sell_ms IS NOT NULL
