-- uses: scoped_depth_results
WITH winners AS (
    SELECT * FROM scoped_depth_results
    WHERE scope = 'live'
    QUALIFY row_number() OVER (PARTITION BY rowkey
                               ORDER BY profit_depth_500_usdt DESC, binance_msg_id, kraken_msg_id) = 1
)
SELECT rowkey, unnest(['time:val', 'info:sym', 'info:dir']) AS cell,
       unnest([epoch_ms(ts_ms)::VARCHAR, symbol, direction]) AS text_val, NULL::DOUBLE AS num_val
FROM winners
UNION ALL
SELECT rowkey,
       unnest(['trade_info:cost_used_usdt', 'trade_info:base_qty', 'depth_metrics:vwap_buy',
               'depth_metrics:vwap_sell', 'depth_metrics:levels_buy', 'depth_metrics:levels_sell',
               'profit_metrics:roi_depth_500_pct', 'profit_metrics:profit_depth_500_usdt']),
       NULL,
       unnest([cost_used_usdt, base_qty, vwap_buy, vwap_sell, levels_buy, levels_sell,
               roi_depth_500_pct, profit_depth_500_usdt])
FROM winners
