-- uses: daily_depth_results
SELECT rowkey, readable_time, symbol, direction, cost_used_usdt, base_qty, vwap_buy, vwap_sell,
       levels_buy, levels_sell, roi_depth_500_pct, profit_depth_500_usdt, dt
FROM daily_depth_results
