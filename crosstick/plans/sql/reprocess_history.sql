-- uses: scoped_job_rows
SELECT job, dt, count(*) FILTER (scope != 'pooled') AS daily_rows, count(*) FILTER (scope = 'pooled') AS pooled_rows,
       count(DISTINCT rowkey) - count(DISTINCT rowkey) FILTER (scope != 'pooled') AS keys_gained,
       count(DISTINCT rowkey) - count(DISTINCT rowkey) FILTER (scope = 'pooled') AS keys_lost,
       count(DISTINCT rowkey) - keys_gained - keys_lost AS keys_kept
FROM scoped_job_rows
GROUP BY job, dt
