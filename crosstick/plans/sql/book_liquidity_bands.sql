-- uses: depth_dedup, book_tops
WITH banded AS (
    SELECT *, (best_bid + best_ask) / 2 AS mid, unnest([5, 10, 25, 100]) AS band_bps
    FROM depth_dedup JOIN book_tops USING (msg_id)
    WHERE bid_levels > 0 AND ask_levels > 0
), per_book AS (
    SELECT exchange, symbol, band_bps, msg_id,
           sum(if(side = 'bid' AND 10000 * abs(price - mid) / mid <= band_bps + 1e-6, price * qty, 0)) AS bid_usdt,
           sum(if(side = 'ask' AND 10000 * abs(price - mid) / mid <= band_bps + 1e-6, price * qty, 0)) AS ask_usdt
    FROM banded JOIN ladders USING (msg_id)
    GROUP BY ALL
)
SELECT exchange, symbol, band_bps, count(*) AS books, avg(bid_usdt) AS mean_bid_usdt, avg(ask_usdt) AS mean_ask_usdt,
       count(*) FILTER (bid_usdt > 500 - 1e-6 AND ask_usdt > 500 - 1e-6) AS deep_books
FROM per_book
GROUP BY ALL
