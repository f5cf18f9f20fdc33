-- uses: venue_spreads
WITH RECURSIVE trimming AS (
    SELECT symbol, 0 AS step, list(gap_bps) AS kept FROM venue_spreads GROUP BY symbol
    UNION ALL
    SELECT symbol, step + 1, rest
    FROM (SELECT *, [gap FOR gap IN kept IF abs(gap - centre) <= 3 * deviation + 1e-9] AS rest
          FROM (SELECT *, list_avg(kept) AS centre, list_stddev_pop(kept) AS deviation FROM trimming))
    WHERE len(rest) < len(kept)
)
SELECT symbol, max(len(kept)) OVER (PARTITION BY symbol) AS total_values, len(kept) AS kept_values, step AS rounds,
       if(abs(list_avg(kept)) <= 1e-9, 0, list_avg(kept)) AS mean_bps,
       if(list_stddev_pop(kept) <= 1e-9, 0, list_stddev_pop(kept)) AS sd_bps
FROM trimming
QUALIFY step = max(step) OVER (PARTITION BY symbol)
