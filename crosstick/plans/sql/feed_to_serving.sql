-- uses: valid_quotes as raw_bbo, valid_books as raw_depth, valid_trades as raw_trades
-- uses: bbo_stream_job, bbo_keyed_cells, depth_keyed_cells
SELECT 'bbo_signals' AS store_name, rowkey, symbol, readable_time, direction, profit_usdt FROM bbo_stream_job
UNION ALL
SELECT store_name, rowkey, max(text_val) FILTER (cell = 'info:sym'), max(text_val) FILTER (cell = 'time:val'),
       max(text_val) FILTER (cell = 'info:dir'), max(num_val) FILTER (cell LIKE 'profit_metrics:profit%')
FROM (SELECT 'bbo_results' AS store_name, * FROM bbo_keyed_cells UNION ALL FROM depth_keyed_cells)
GROUP BY store_name, rowkey
