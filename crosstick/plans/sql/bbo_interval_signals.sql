-- uses: interval_signals
SELECT * EXCLUDE (fee, delay_ms) FROM interval_signals WHERE fee > 0
