-- uses: scoped_quote_results
WITH winners AS (
    SELECT * FROM scoped_quote_results
    WHERE scope != 'pooled'
    QUALIFY row_number() OVER (PARTITION BY rowkey
                               ORDER BY scope DESC, profit_usdt DESC NULLS LAST, binance_ms, kraken_ms) = 1
)
SELECT rowkey, unnest(['time:val', 'info:sym', 'info:dir']) AS cell,
       unnest([readable_time, symbol, direction]) AS text_val, NULL::DOUBLE AS num_val
FROM winners
UNION ALL
SELECT rowkey,
       unnest(['trade_info:buy', 'trade_info:sell', 'trade_info:qty', 'profit_metrics:profit', 'profit_metrics:roi']),
       NULL, unnest([buy_price, sell_price, trade_qty, profit_usdt, roi_pct])
FROM winners
