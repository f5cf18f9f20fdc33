-- Depth opportunities with each buy bucket and each sell bucket of the next 20 seconds, daily and pooled.
-- uses: scoped_depth_results, scoped_trade_buckets
SELECT o.*, b.time_sec AS buy_sec, s.time_sec AS sell_sec,
       b.trade_count AS buy_trade_count, coalesce(b.qty, 0) AS buy_trade_qty, coalesce(b.vwap, 0) AS buy_trade_vwap,
       s.trade_count AS sell_trade_count, coalesce(s.qty, 0) AS sell_trade_qty, coalesce(s.vwap, 0) AS sell_trade_vwap
FROM scoped_depth_results o
JOIN scoped_trade_buckets b ON b.scope = o.scope AND b.symbol = o.symbol AND b.exchange = o.buy_exchange
     AND b.side = 'buy' AND b.time_sec BETWEEN o.time_sec AND o.time_sec + 20
JOIN scoped_trade_buckets s ON s.scope = o.scope AND s.symbol = o.symbol AND s.exchange = o.sell_exchange
     AND s.side = 'sell' AND s.time_sec BETWEEN o.time_sec AND o.time_sec + 20
WHERE o.notional = 500
