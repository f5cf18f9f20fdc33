-- uses: sound_quotes
WITH marked AS (
    SELECT *, [bid_price, bid_qty, ask_price, ask_qty] AS quote,
           if(quote = lag(quote) OVER market AND ts_ms - lag(ts_ms) OVER market <= 5000, 0, 1) AS opens
    FROM sound_quotes
    WINDOW market AS (PARTITION BY exchange, symbol ORDER BY ts_ms)
)
SELECT exchange, symbol, min(ts_ms) AS from_ms, max(ts_ms) AS to_ms, count(*) AS quotes, bid_price, ask_price
FROM (SELECT *, sum(opens) OVER (PARTITION BY exchange, symbol ORDER BY ts_ms) AS run FROM marked)
GROUP BY exchange, symbol, run, bid_price, ask_price
HAVING to_ms - from_ms >= 3000
