-- uses: normalize_bbo
WITH dated AS (
    SELECT *, ts_ingest_ms // 1000 AS time_sec, epoch_ms(ts_ingest_ms)::DATE AS dt FROM normalize_bbo
), kept AS (
    SELECT * FROM dated
    WHERE bid_price IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY exchange, symbol, ts_ingest_ms ORDER BY response_id) = 1
), found AS (
    SELECT symbol, dt, time_sec,
           100 * (k.bid_price - b.ask_price) / nullif(b.ask_price, 0) AS binance_roi,
           100 * (b.bid_price - k.ask_price) / nullif(k.ask_price, 0) AS kraken_roi,
           if(binance_roi > kraken_roi, binance_roi, kraken_roi) AS roi,
           if(binance_roi > kraken_roi, least(b.ask_qty, k.bid_qty) * (k.bid_price - b.ask_price),
              least(k.ask_qty, b.bid_qty) * (b.bid_price - k.ask_price)) AS profit
    FROM kept b JOIN kept k USING (symbol, dt, time_sec)
    WHERE b.exchange = 'binance' AND k.exchange = 'kraken' AND roi > 0
)
SELECT symbol, dt, quotes, count(roi) AS opportunities, count(DISTINCT time_sec) AS opportunity_seconds,
       coalesce(sum(profit), 0) AS total_profit_usdt, max(roi) AS best_roi_pct
FROM (SELECT symbol, dt, count(*) AS quotes FROM dated GROUP BY ALL) LEFT JOIN found USING (symbol, dt)
GROUP BY ALL
