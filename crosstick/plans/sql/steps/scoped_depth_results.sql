-- The book pairs whose better route pays. Pooled pairs are walked for several notionals, the others for 500.
-- uses: scoped_book_pairs, ladders
WITH routes AS (
    SELECT *, unnest([true, false]) AS on_binance
    FROM (SELECT *, unnest(if(scope = 'pooled', [100, 500, 2500, 10000], [500])) AS notional FROM scoped_book_pairs)
), bought AS (
    SELECT r.*, sum(least(price * qty, notional - value_before)) AS cost_used_usdt,
           sum(least(price * qty, notional - value_before) / price) AS base_qty, count(*) AS levels_buy
    FROM routes r JOIN ladders ON msg_id = if(on_binance, binance_msg_id, kraken_msg_id)
    WHERE side = 'ask' AND notional - value_before > 1e-12
    GROUP BY ALL
), sold AS (
    SELECT b.*, sum(price * least(qty, base_qty - qty_before)) AS revenue,
           sum(least(qty, base_qty - qty_before)) AS sold_qty, count(*) AS levels_sell
    FROM bought b JOIN ladders ON msg_id = if(on_binance, kraken_msg_id, binance_msg_id)
    WHERE side = 'bid' AND base_qty - qty_before > 1e-12
    GROUP BY ALL
)
SELECT *, symbol || '|' || ts_ms AS rowkey, ts_ms // 1000 AS time_sec,
       strftime(epoch_ms(ts_ms), '%Y-%m-%d %H:%M:%S') AS readable_time, epoch_ms(ts_ms)::DATE AS dt,
       if(on_binance, 'Binance -> Kraken', 'Kraken -> Binance') AS direction,
       if(on_binance, 'binance', 'kraken') AS buy_exchange, if(on_binance, 'kraken', 'binance') AS sell_exchange,
       cost_used_usdt / base_qty AS vwap_buy, revenue / sold_qty AS vwap_sell,
       revenue - cost_used_usdt AS profit_depth_500_usdt,
       100 * profit_depth_500_usdt / cost_used_usdt AS roi_depth_500_pct
FROM sold
WHERE profit_depth_500_usdt > 1e-9
QUALIFY row_number() OVER (PARTITION BY scope, binance_msg_id, kraken_msg_id, notional
                           ORDER BY profit_depth_500_usdt DESC, on_binance) = 1
