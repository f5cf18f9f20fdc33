-- uses: depth_dedup
WITH steps AS (
    SELECT *, price - lag(price) OVER (PARTITION BY msg_id, side, usable ORDER BY level_no) AS step,
           count(*) OVER (PARTITION BY msg_id, side, usable, price) AS alike
    FROM depth_parse
), faults AS (
    SELECT msg_id, bool_or(NOT usable) AS has_bad_level,
           bool_or(usable AND if(side = 'ask', step < 0, step > 0)) AS is_unsorted,
           bool_or(usable AND alike > 1) AS has_repeat,
           max(price) FILTER (usable AND side = 'bid') > min(price) FILTER (usable AND side = 'ask') AS is_crossed,
           sum(price * qty) FILTER (usable AND side = 'ask') AS ask_usdt
    FROM steps
    GROUP BY msg_id
)
SELECT exchange, symbol, count(*) AS books, count(*) FILTER (bid_levels = 0 OR ask_levels = 0) AS side_missing,
       count(*) FILTER (has_bad_level) AS bad_level, count(*) FILTER (is_unsorted) AS unsorted,
       count(*) FILTER (has_repeat) AS price_repeated, count(*) FILTER (is_crossed) AS crossed,
       count(*) FILTER (coalesce(ask_usdt, 0) < 500 - 1e-6) AS thin
FROM depth_dedup LEFT JOIN faults USING (msg_id)
GROUP BY ALL
