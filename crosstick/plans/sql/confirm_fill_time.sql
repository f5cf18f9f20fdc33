-- uses: leg_trades
SELECT rowkey, symbol, base_qty,
       min(trade_ms - ts_ms) FILTER (side = 'buy' AND so_far >= base_qty - 1e-9) AS buy_fill_ms,
       min(trade_ms - ts_ms) FILTER (side = 'sell' AND so_far >= base_qty - 1e-9) AS sell_fill_ms,
       buy_fill_ms IS NOT NULL AND sell_fill_ms IS NOT NULL AS filled,
       least(1, sum(qty) FILTER (side = 'buy') / base_qty, sum(qty) FILTER (side = 'sell') / base_qty) AS fill_share
FROM (SELECT *, sum(qty) OVER (PARTITION BY rowkey, side ORDER BY trade_ms) AS so_far FROM leg_trades)
GROUP BY rowkey, symbol, base_qty
HAVING count(DISTINCT side) = 2
