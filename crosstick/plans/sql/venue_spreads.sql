-- uses: closing_quotes
SELECT * EXCLUDE (on_binance) FROM (
    SELECT symbol, time_sec, b.mid AS binance_mid, k.mid AS kraken_mid,
           b.ask_price - b.bid_price AS binance_spread, k.ask_price - k.bid_price AS kraken_spread,
           if(abs(10000 * (k.mid - b.mid) / b.mid) <= 1e-9, 0, 10000 * (k.mid - b.mid) / b.mid) AS gap_bps,
           100 * (k.bid_price - b.ask_price) / b.ask_price
               > 100 * (b.bid_price - k.ask_price) / k.ask_price AS on_binance,
           if(on_binance, 'Binance->Kraken', 'Kraken->Binance') AS direction,
           if(on_binance, b.ask_price, k.ask_price) AS buy_price,
           if(on_binance, k.bid_price, b.bid_price) AS sell_price,
           sell_price - buy_price AS cross_spread,
           if(on_binance, least(b.ask_qty, k.bid_qty), least(k.ask_qty, b.bid_qty)) AS trade_qty,
           100 * cross_spread / buy_price AS roi_pct
    FROM closing_quotes b JOIN closing_quotes k USING (symbol, time_sec)
    WHERE b.exchange = 'binance' AND k.exchange = 'kraken'
)
