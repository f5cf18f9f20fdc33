-- uses: shown_signals
SELECT rowkey, key_symbol, row_number() OVER (ORDER BY key_ms DESC NULLS LAST, rowkey DESC)::INT AS place,
       readable_time, symbol, direction, profit_usdt
FROM shown_signals
QUALIFY place <= 5
