-- uses: scoped_book_pairs, scoped_depth_results
SELECT symbol, notional, count(*) AS pairs, count(rowkey) AS opportunities,
       count(*) FILTER (notional - cost_used_usdt > 1e-6) AS short_fills,
       coalesce(sum(cost_used_usdt), 0) AS total_cost_usdt,
       coalesce(sum(profit_depth_500_usdt), 0) AS total_profit_usdt, avg(levels_buy + levels_sell) AS mean_levels
FROM (SELECT *, unnest([100, 500, 2500, 10000]) AS notional FROM scoped_book_pairs WHERE scope = 'pooled')
LEFT JOIN scoped_depth_results USING (scope, symbol, ts_ms, notional)
GROUP BY ALL
