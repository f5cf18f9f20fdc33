-- uses: pooled_depth_results
SELECT rowkey, symbol, direction, base_qty, profit_depth_500_usdt, binance_msg_id, kraken_msg_id, last_input_dt, dt
FROM pooled_depth_results
