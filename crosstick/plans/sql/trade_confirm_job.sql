-- uses: scoped_confirmations
SELECT rowkey, readable_time, symbol, direction, buy_exchange, sell_exchange, cost_used_usdt, base_qty,
       vwap_buy AS depth_vwap_buy, vwap_sell AS depth_vwap_sell, levels_buy, levels_sell,
       roi_depth_500_pct, profit_depth_500_usdt, buy_trade_count, buy_trade_qty, buy_trade_vwap,
       sell_trade_count, sell_trade_qty, sell_trade_vwap, true AS both_sides_traded, dt
FROM scoped_confirmations
WHERE scope != 'pooled'
