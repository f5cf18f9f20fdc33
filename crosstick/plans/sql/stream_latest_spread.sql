-- uses: timely_quotes
WITH newest AS (
    SELECT * FROM timely_quotes
    WHERE bid_price > 0 AND ask_price > 0
    QUALIFY row_number() OVER (PARTITION BY exchange, symbol ORDER BY ts_ingest_ms DESC, msg_id) = 1
)
SELECT symbol, b.ts_ingest_ms AS binance_ts_ms, b.bid_price AS binance_bid, b.ask_price AS binance_ask,
       k.ts_ingest_ms AS kraken_ts_ms, k.bid_price AS kraken_bid, k.ask_price AS kraken_ask,
       greatest(kraken_bid - binance_ask, binance_bid - kraken_ask) AS cross_spread,
       coalesce(abs(binance_ts_ms - kraken_ts_ms) <= 2000, false) AS fresh
FROM (FROM newest WHERE exchange = 'binance') b FULL JOIN (FROM newest WHERE exchange = 'kraken') k USING (symbol)
