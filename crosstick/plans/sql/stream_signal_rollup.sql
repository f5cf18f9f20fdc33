-- uses: live_signals
SELECT symbol, direction, window_start_ms, count(*) AS signals, avg(profit_usdt) AS mean_profit_usdt,
       max(profit_usdt) AS max_profit_usdt, max(roi_pct) AS max_roi_pct
FROM (SELECT *, (binance_ts_ms // 60000 - unnest(range(5))) * 60000 AS window_start_ms FROM live_signals)
GROUP BY ALL
