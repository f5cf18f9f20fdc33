-- uses: interval_signals, clocked_quotes
WITH timely AS (SELECT msg_id FROM clocked_quotes WHERE by_newest)
SELECT symbol || '|' || binance_ts_ms AS rowkey, symbol, binance_ts_ms AS ts_ms,
       epoch_ms(binance_ts_ms)::VARCHAR AS readable_time, direction, exec_volume, profit_usdt, roi_pct
FROM interval_signals
WHERE fee = 0 AND roi_pct IS NOT NULL AND binance_msg_id IN (FROM timely) AND kraken_msg_id IN (FROM timely)
QUALIFY row_number() OVER (PARTITION BY symbol, binance_ts_ms
                           ORDER BY profit_usdt DESC, binance_msg_id, kraken_msg_id) = 1
