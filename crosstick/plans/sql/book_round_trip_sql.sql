-- uses: book_buy_walk
WITH trips AS (
    SELECT exchange, symbol, time_sec, cost_used, levels_buy,
           sum(price * least(qty, base_qty - qty_before)) AS revenue, count(*) AS levels_sell
    FROM book_buy_walk JOIN depth_dedup USING (exchange, symbol, time_sec) JOIN ladders USING (msg_id)
    WHERE side = 'bid' AND base_qty - qty_before > 1e-12
    GROUP BY ALL
)
SELECT exchange, symbol, count(*) AS books, sum(cost_used) AS total_cost, sum(revenue) AS total_revenue,
       avg(revenue / cost_used) AS mean_recovery, min(revenue / cost_used) AS worst_recovery,
       max(levels_buy + levels_sell) AS max_levels
FROM trips
GROUP BY ALL
