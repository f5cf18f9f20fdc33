-- uses: live_signals
SELECT symbol || '|' || binance_ts_ms AS rowkey, symbol, binance_ts_ms AS ts_ms,
       epoch_ms(binance_ts_ms)::VARCHAR AS readable_time, direction, exec_volume, profit_usdt, roi_pct
FROM live_signals
QUALIFY row_number() OVER (PARTITION BY symbol, binance_ts_ms
                           ORDER BY profit_usdt DESC, binance_msg_id, kraken_msg_id) = 1
