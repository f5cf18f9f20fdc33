-- uses: closing_quotes
WITH seconds AS (
    SELECT symbol, time_sec, count(*)::INT AS venues, first(q ORDER BY ask_price, exchange) AS buy,
           first(q ORDER BY bid_price DESC, exchange) AS sell
    FROM closing_quotes q
    WHERE exchange IN ('binance', 'kraken', 'ondrava', 'pelquix')
    GROUP BY ALL
)
SELECT symbol, time_sec, venues, buy.exchange AS buy_exchange, sell.exchange AS sell_exchange,
       buy.ask_price AS buy_price, sell.bid_price AS sell_price, least(buy.ask_qty, sell.bid_qty) AS trade_qty,
       trade_qty * (sell_price - buy_price) AS profit_usdt, 100 * (sell_price - buy_price) / buy_price AS roi_pct
FROM seconds
WHERE sell_price > buy_price
