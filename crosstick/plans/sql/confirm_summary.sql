-- uses: leg_trades
SELECT rowkey, symbol, time_sec, direction, profit_depth_500_usdt,
       count(*) FILTER (side = 'buy') AS buy_trade_count, sum(qty) FILTER (side = 'buy') AS buy_trade_qty,
       sum(price * qty) FILTER (side = 'buy') / sum(qty) FILTER (side = 'buy') AS buy_trade_vwap,
       count(*) FILTER (side = 'sell') AS sell_trade_count, sum(qty) FILTER (side = 'sell') AS sell_trade_qty,
       sum(price * qty) FILTER (side = 'sell') / sum(qty) FILTER (side = 'sell') AS sell_trade_vwap
FROM leg_trades
GROUP BY ALL
HAVING buy_trade_count > 0 AND sell_trade_count > 0
