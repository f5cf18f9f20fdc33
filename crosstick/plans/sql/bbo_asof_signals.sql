-- uses: sound_quotes
SELECT m.symbol, m.ts_ms, if(k.bid_price > b.ask_price, 'Binance->Kraken', 'Kraken->Binance') AS direction,
       least(b.ask_price, k.ask_price) AS buy_price, greatest(b.bid_price, k.bid_price) AS sell_price,
       if(k.bid_price > b.ask_price, least(b.ask_qty, k.bid_qty), least(k.ask_qty, b.bid_qty)) AS trade_qty,
       trade_qty * (sell_price - buy_price) AS profit_usdt, 100 * (sell_price - buy_price) / buy_price AS roi_pct,
       m.ts_ms - least(b.ts_ms, k.ts_ms) AS age_ms
FROM (SELECT DISTINCT symbol, ts_ms FROM sound_quotes WHERE exchange IN ('binance', 'kraken')) m
ASOF JOIN (FROM sound_quotes WHERE exchange = 'binance') b ON b.symbol = m.symbol AND b.ts_ms <= m.ts_ms
ASOF JOIN (FROM sound_quotes WHERE exchange = 'kraken') k ON k.symbol = m.symbol AND k.ts_ms <= m.ts_ms
WHERE age_ms <= 2000 AND sell_price > buy_price
