-- uses: scoped_quote_results
SELECT rowkey, symbol, direction, buy_price, sell_price, trade_qty, profit_usdt, roi_pct, readable_time, dt
FROM scoped_quote_results
WHERE scope != 'pooled'
