SELECT 'bbo' AS dataset, * FROM raw_bbo
UNION ALL
SELECT 'depth', * FROM raw_depth
UNION ALL
SELECT 'trades', * FROM raw_trades
