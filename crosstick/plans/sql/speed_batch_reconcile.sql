-- uses: scoped_quote_results, bbo_stream_job
WITH batch AS (
    SELECT symbol, time_sec, max(profit_usdt) AS best, true AS in_batch
    FROM scoped_quote_results
    WHERE scope != 'pooled'
    GROUP BY symbol, time_sec
), speed AS (
    SELECT DISTINCT symbol, ts_ms // 1000 AS time_sec, true AS in_speed FROM bbo_stream_job
)
SELECT symbol, epoch_ms(time_sec * 1000)::DATE AS dt, count(*) FILTER (in_batch AND in_speed) AS in_both,
       count(*) FILTER (in_speed IS NULL) AS batch_only, count(*) FILTER (in_batch IS NULL) AS speed_only,
       coalesce(sum(best) FILTER (in_speed IS NULL), 0) AS missed_profit_usdt,
       in_both / nullif(in_both + batch_only, 0) AS recall
FROM batch FULL JOIN speed USING (symbol, time_sec)
GROUP BY 1, 2
