-- uses: depth_dedup, ladders
WITH fills AS (
    SELECT msg_id, price, least(price * qty, 500 - value_before) AS spent
    FROM ladders
    WHERE side = 'ask' AND 500 - value_before > 1e-12
)
SELECT exchange, symbol, time_sec, coalesce(sum(spent / price), 0) AS base_qty,
       coalesce(sum(spent) / sum(spent / price), 0) AS vwap_buy,
       coalesce(sum(spent), 0) AS cost_used, count(spent) AS levels_buy
FROM depth_dedup LEFT JOIN fills USING (msg_id)
GROUP BY ALL
