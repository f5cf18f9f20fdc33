-- uses: scoped_depth_results
SELECT * FROM scoped_depth_results WHERE scope NOT IN ('pooled', 'live')
