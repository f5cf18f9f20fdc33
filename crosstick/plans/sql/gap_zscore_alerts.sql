-- uses: venue_spreads
SELECT symbol, time_sec, gap_bps, count(*) OVER recent AS baseline_rows,
       if(abs(avg(gap_bps) OVER recent) <= 1e-9, 0, avg(gap_bps) OVER recent) AS mean_bps,
       stddev_samp(gap_bps) OVER recent AS sd_bps, (gap_bps - mean_bps) / sd_bps AS zscore
FROM venue_spreads
WINDOW recent AS (PARTITION BY symbol ORDER BY time_sec RANGE BETWEEN 60 PRECEDING AND 1 PRECEDING)
QUALIFY baseline_rows >= 10 AND sd_bps >= 0.01 AND abs(zscore) > 3
