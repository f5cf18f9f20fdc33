-- uses: store_rows
SELECT rowkey, key_symbol, row_number() OVER (PARTITION BY key_symbol ORDER BY rowkey)::INT AS place,
       cells['info:sym'] AS symbol, cells['trade_info:buy_count'] AS buy_count,
       cells['trade_info:sell_count'] AS sell_count, cells['profit_metrics:profit_depth_500_usdt'] AS profit_usdt
FROM store_rows
WHERE store_name = 'trade_confirmed'
QUALIFY place <= 5
