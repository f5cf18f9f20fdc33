-- uses: interval_signals
SELECT DISTINCT * FROM interval_signals WHERE fee = 0 AND delay_ms <= 20000 AND roi_pct IS NOT NULL
