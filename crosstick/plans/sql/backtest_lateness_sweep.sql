-- uses: interval_signals
WITH keys AS (
    SELECT symbol, binance_ts_ms, min(delay_ms) AS needed_ms
    FROM interval_signals
    WHERE fee = 0 AND delay_ms IS NOT NULL AND roi_pct IS NOT NULL
    GROUP BY ALL
)
SELECT symbol, lateness_ms, count(*) AS possible_signals, count(*) FILTER (needed_ms <= lateness_ms) AS kept_signals,
       kept_signals / possible_signals AS kept_share
FROM (SELECT *, unnest([500, 2000, 5000, 20000, 60000, 600000]) AS lateness_ms FROM keys)
GROUP BY symbol, lateness_ms
