-- uses: scoped_quote_results, scoped_confirmations
WITH results AS (
    SELECT 'arbitrage_bbo_batch' AS table_name, scope, dt, rowkey, profit_usdt FROM scoped_quote_results
    UNION ALL
    SELECT 'arbitrage_depth_batch', scope, dt, rowkey, profit_depth_500_usdt
    FROM scoped_depth_results WHERE notional = 500 AND scope != 'live'
    UNION ALL
    SELECT 'arbitrage_trades_confirmed_batch', scope, dt, rowkey, profit_depth_500_usdt FROM scoped_confirmations
), days AS (
    SELECT dt FROM raw_bbo UNION SELECT dt FROM raw_depth UNION SELECT dt FROM raw_trades
), staged AS (
    SELECT *, unnest(CASE WHEN scope = 'pooled' THEN ['reprocessed']
                          WHEN scope = (SELECT max(dt) FROM days) THEN ['extended', 'rerun']
                          ELSE ['loaded', 'extended', 'rerun'] END) AS stage
    FROM results
)
SELECT stage, table_name, dt, count(*) AS row_count, count(DISTINCT rowkey) AS opportunity_seconds,
       coalesce(sum(profit_usdt), 0) AS total_profit_usdt
FROM staged
GROUP BY ALL
