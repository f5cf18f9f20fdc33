-- uses: bbo_batch_job, depth_batch_job
WITH results AS (
    SELECT 'bbo' AS kind, symbol, direction, rowkey, readable_time, profit_usdt AS profit, roi_pct AS roi
    FROM bbo_batch_job
    UNION ALL
    SELECT 'depth', symbol, direction, rowkey, readable_time, profit_depth_500_usdt, roi_depth_500_pct
    FROM depth_batch_job
)
SELECT kind, symbol, direction, grain, period, count(*) AS opportunities, count(DISTINCT rowkey) AS active_seconds,
       sum(profit) AS total_profit, max(profit) AS max_profit, avg(roi) AS mean_roi_pct, max(roi) AS max_roi_pct
FROM (SELECT *, unnest(['hour', 'day', 'all']) AS grain,
             unnest([left(readable_time, 13), left(readable_time, 10), 'all']) AS period FROM results)
GROUP BY ALL
