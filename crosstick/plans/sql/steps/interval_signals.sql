-- Pairs of quote lines within two seconds that pay, at no fee and at 0.1 %.
-- delay_ms is how late the later line was, or null if either arrived before its own time.
-- uses: quote_lines
WITH lines AS (
    SELECT *, ts_ingest_ms // 2000 AS slot, epoch_ms(arrived_at) - ts_ingest_ms AS delay
    FROM quote_lines
), pairs AS (
    SELECT symbol, fee, if(least(b.delay, k.delay) >= 0, greatest(b.delay, k.delay), NULL) AS delay_ms,
           b.msg_id AS binance_msg_id, k.msg_id AS kraken_msg_id,
           b.ts_ingest_ms AS binance_ts_ms, k.ts_ingest_ms AS kraken_ts_ms,
           least(b.ask_qty, k.bid_qty) AS binance_volume, least(k.ask_qty, b.bid_qty) AS kraken_volume,
           binance_volume * (k.bid_price * (1 - fee) - b.ask_price * (1 + fee)) AS binance_profit,
           kraken_volume * (b.bid_price * (1 - fee) - k.ask_price * (1 + fee)) AS kraken_profit,
           100 * (k.bid_price - b.ask_price) / nullif(b.ask_price, 0) AS binance_roi,
           100 * (b.bid_price - k.ask_price) / nullif(k.ask_price, 0) AS kraken_roi
    FROM (SELECT *, unnest([0, 0.001]::DOUBLE[]) AS fee FROM lines WHERE exchange = 'binance') b
    JOIN (SELECT * REPLACE (slot + unnest([-1, 0, 1]) AS slot) FROM lines WHERE exchange = 'kraken') k
         USING (symbol, slot)
    WHERE abs(b.ts_ingest_ms - k.ts_ingest_ms) <= 2000
)
SELECT fee, delay_ms, symbol, binance_msg_id, kraken_msg_id, binance_ts_ms, kraken_ts_ms,
       if(binance_roi > kraken_roi, 'Binance->Kraken', 'Kraken->Binance') AS direction,
       if(binance_roi > kraken_roi, binance_volume, kraken_volume) AS exec_volume,
       if(binance_profit > kraken_profit, binance_profit, kraken_profit) AS profit_usdt,
       if(binance_roi > kraken_roi, binance_roi, kraken_roi) AS roi_pct
FROM pairs
WHERE profit_usdt > 1e-9
