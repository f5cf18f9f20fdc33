-- uses: shown_signals
SELECT rowkey, key_symbol, row_number() OVER (PARTITION BY key_symbol ORDER BY rowkey DESC)::INT AS place,
       readable_time, symbol, direction, profit_usdt
FROM shown_signals
QUALIFY place <= 5
