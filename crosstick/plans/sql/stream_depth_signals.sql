-- uses: scoped_depth_results
SELECT binance_msg_id, kraken_msg_id, symbol, ts_ms, direction, cost_used_usdt, base_qty, vwap_buy, vwap_sell,
       roi_depth_500_pct, profit_depth_500_usdt
FROM scoped_depth_results
WHERE scope = 'live'
