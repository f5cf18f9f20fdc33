-- uses: depth_dedup, ladders
WITH bids AS (
    SELECT *, 500 / first(price) OVER (PARTITION BY msg_id ORDER BY level_no) AS offered
    FROM ladders
    WHERE side = 'bid'
), fills AS (
    SELECT msg_id, offered, price, least(qty, offered - qty_before) AS sold, offered - qty_before - sold AS rest
    FROM bids
    WHERE offered - qty_before > 1e-12
)
SELECT exchange, symbol, time_sec, coalesce(max(offered), 0) AS offered_qty,
       coalesce(sum(sold * price), 0) AS revenue, coalesce(sum(sold * price) / sum(sold), 0) AS vwap_sell,
       count(sold) AS levels_sell, coalesce(min(rest), 0) AS unsold_qty
FROM depth_dedup LEFT JOIN fills USING (msg_id)
GROUP BY ALL
