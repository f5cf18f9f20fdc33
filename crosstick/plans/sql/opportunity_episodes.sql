-- uses: venue_spreads
WITH marked AS (
    SELECT *, if(time_sec - lag(time_sec) OVER (PARTITION BY symbol, direction ORDER BY time_sec) <= 2, 0, 1) AS opens
    FROM venue_spreads
    WHERE roi_pct > 0
)
SELECT symbol, direction, min(time_sec) AS start_sec, max(time_sec) AS end_sec, count(*) AS open_seconds,
       max(roi_pct) AS peak_roi_pct, arg_min(trade_qty * cross_spread, time_sec) AS first_profit_usdt
FROM (SELECT *, sum(opens) OVER (PARTITION BY symbol, direction ORDER BY time_sec) AS episode FROM marked)
GROUP BY symbol, direction, episode
