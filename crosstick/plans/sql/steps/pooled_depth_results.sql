-- uses: scoped_depth_results
SELECT * FROM scoped_depth_results WHERE scope = 'pooled' AND notional = 500
