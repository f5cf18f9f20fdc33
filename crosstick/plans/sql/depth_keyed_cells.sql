-- uses: daily_depth_results, scoped_confirmations
WITH results AS (
    SELECT * FROM daily_depth_results QUALIFY row_number() OVER (PARTITION BY rowkey ORDER BY scope DESC) = 1
), confirmed AS (
    SELECT * FROM scoped_confirmations
    WHERE scope != 'pooled'
    QUALIFY row_number() OVER (PARTITION BY rowkey ORDER BY scope DESC, buy_sec DESC, sell_sec DESC) = 1
)
SELECT 'depth_results' AS store_name, rowkey, unnest(['time:val', 'info:sym', 'info:dir']) AS cell,
       unnest([readable_time, symbol, direction]) AS text_val, NULL::DOUBLE AS num_val
FROM results
UNION ALL
SELECT 'depth_results', rowkey,
       unnest(['trade_info:cost_used_usdt', 'trade_info:base_qty', 'depth_metrics:vwap_buy',
               'depth_metrics:vwap_sell', 'depth_metrics:levels_buy', 'depth_metrics:levels_sell',
               'profit_metrics:roi_depth_500_pct', 'profit_metrics:profit_depth_500_usdt']),
       NULL,
       unnest([cost_used_usdt, base_qty, vwap_buy, vwap_sell, levels_buy, levels_sell,
               roi_depth_500_pct, profit_depth_500_usdt])
FROM results
UNION ALL
SELECT 'trade_confirmed', rowkey, unnest(['time:val', 'info:sym', 'info:dir', 'confirm:both_sides_traded']),
       unnest([readable_time, symbol, direction, 'True']), NULL
FROM confirmed
UNION ALL
SELECT 'trade_confirmed', rowkey,
       unnest(['profit_metrics:profit_depth_500_usdt', 'trade_info:buy_count', 'trade_info:sell_count']),
       NULL, unnest([profit_depth_500_usdt, buy_trade_count, sell_trade_count])
FROM confirmed
