-- uses: store_rows
SELECT rowkey, key_symbol, key_ms, coalesce(cells['time:val'], 'N/A') AS readable_time,
       coalesce(cells['info:sym'], 'Unknown') AS symbol, coalesce(cells['info:dir'], '--') AS direction,
       coalesce(cells['signal:profit_usdt'], '0.0') AS profit_usdt
FROM store_rows
WHERE store_name = 'bbo_signals'
