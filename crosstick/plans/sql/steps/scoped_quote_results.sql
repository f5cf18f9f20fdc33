-- Quote opportunities of each archive day (scope is the day) and of all days together (scope is 'pooled').
-- uses: quote_lines
WITH kept AS (
    SELECT *, ts_ingest_ms // 1000 AS time_sec, (bid_price + ask_price) / 2 AS mid
    FROM (SELECT *, unnest([dt, 'pooled']) AS scope FROM quote_lines)
    WHERE bid_price IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY scope, exchange, symbol, ts_ingest_ms ORDER BY msg_id) = 1
), routes AS (
    SELECT scope, symbol, time_sec, b.ts_ingest_ms AS binance_ms, k.ts_ingest_ms AS kraken_ms,
           coalesce(100 * (k.bid_price - b.ask_price) / nullif(b.ask_price, 0)
                  > 100 * (b.bid_price - k.ask_price) / nullif(k.ask_price, 0), false) AS on_binance,
           if(on_binance, b.ask_price, k.ask_price) AS buy_price,
           if(on_binance, k.bid_price, b.bid_price) AS sell_price,
           if(on_binance, least(b.ask_qty, k.bid_qty), least(k.ask_qty, b.bid_qty)) AS trade_qty,
           b.bid_price > 0 AND b.bid_qty > 0 AND b.ask_qty > 0 AND b.bid_price <= b.ask_price
               AND k.bid_price > 0 AND k.bid_qty > 0 AND k.ask_qty > 0 AND k.bid_price <= k.ask_price AS both_sound,
           10000 * (k.mid - b.mid) / b.mid AS gap_bps
    FROM kept b JOIN kept k USING (scope, symbol, time_sec)
    WHERE b.exchange = 'binance' AND k.exchange = 'kraken'
)
SELECT *, symbol || '|' || time_sec * 1000 AS rowkey,
       if(on_binance, 'Binance->Kraken', 'Kraken->Binance') AS direction,
       trade_qty * (sell_price - buy_price) AS profit_usdt,
       100 * (sell_price - buy_price) / nullif(buy_price, 0) AS roi_pct,
       strftime(epoch_ms(time_sec * 1000), '%Y-%m-%d %H:%M:%S') AS readable_time,
       epoch_ms(time_sec * 1000)::DATE AS dt
FROM routes
WHERE roi_pct > 0
