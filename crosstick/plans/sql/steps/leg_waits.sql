-- Each pooled depth opportunity with the seconds until the next trade on either leg.
-- uses: pooled_depth_results, trades_dedup
SELECT rowkey, o.symbol, time_sec, direction, profit_depth_500_usdt,
       min(ts_ingest_ms // 1000 - time_sec) FILTER (side = 'buy' AND exchange = buy_exchange) AS buy_wait_sec,
       min(ts_ingest_ms // 1000 - time_sec) FILTER (side = 'sell' AND exchange = sell_exchange) AS sell_wait_sec
FROM pooled_depth_results o LEFT JOIN trades_dedup t ON t.symbol = o.symbol AND ts_ingest_ms // 1000 >= time_sec
GROUP BY ALL
