-- The keys of all three jobs' result rows, daily and pooled.
-- uses: scoped_quote_results, scoped_confirmations
SELECT 'bbo' AS job, scope, dt, rowkey FROM scoped_quote_results
UNION ALL
SELECT 'depth', scope, dt, rowkey FROM scoped_depth_results WHERE notional = 500 AND scope != 'live'
UNION ALL
SELECT 'confirm', scope, dt, rowkey FROM scoped_confirmations
