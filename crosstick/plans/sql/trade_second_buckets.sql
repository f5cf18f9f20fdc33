-- uses: scoped_trade_buckets
SELECT * EXCLUDE (scope) FROM scoped_trade_buckets WHERE scope = 'pooled'
