-- uses: venue_spreads
WITH steps AS (
    SELECT symbol, a.gap_bps AS x, b.gap_bps AS y
    FROM venue_spreads a JOIN venue_spreads b USING (symbol)
    WHERE b.time_sec = a.time_sec + 1 AND abs(a.gap_bps) < 100 AND abs(b.gap_bps) < 100
), fits AS (
    SELECT symbol, count(*) AS examples, regr_intercept(y, x) AS intercept, regr_slope(y, x) AS slope
    FROM steps
    GROUP BY symbol
    HAVING count(*) >= 10 AND stddev_pop(x) >= 0.01
)
SELECT symbol, examples, intercept, slope, sqrt(avg(pow(y - intercept - slope * x, 2))) AS rmse_bps,
       CASE WHEN slope > 0 AND slope < 1 THEN ln(0.5) / ln(slope) END AS half_life_sec
FROM fits JOIN steps USING (symbol)
GROUP BY symbol, examples, intercept, slope
