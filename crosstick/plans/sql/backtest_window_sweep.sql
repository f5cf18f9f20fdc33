-- uses: sound_quotes
WITH per_quote AS (
    SELECT b.symbol, window_ms, b.ts_ms, count(k.ts_ms) AS partners,
           count(*) FILTER (b.bid_price > k.ask_price OR k.bid_price > b.ask_price) AS crossed
    FROM (SELECT *, unnest([250, 500, 1000, 2000, 5000]) AS window_ms FROM sound_quotes WHERE exchange = 'binance') b
    LEFT JOIN (SELECT *, ts_ms // 5000 + unnest([-1, 0, 1]) AS slot FROM sound_quotes WHERE exchange = 'kraken') k
           ON k.symbol = b.symbol AND slot = b.ts_ms // 5000 AND abs(k.ts_ms - b.ts_ms) <= window_ms
    GROUP BY ALL
)
SELECT symbol, window_ms, count(*) AS binance_quotes, count(*) FILTER (partners > 0) AS matched_quotes,
       count(*) FILTER (crossed > 0) AS signal_quotes, sum(partners)::BIGINT AS pairs,
       sum(crossed)::BIGINT AS crossed_pairs
FROM per_quote
GROUP BY ALL
