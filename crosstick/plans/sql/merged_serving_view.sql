-- uses: scoped_quote_results, bbo_stream_job
WITH layers AS (
    SELECT symbol, time_sec, 'batch' AS layer, profit_usdt, roi_pct
    FROM scoped_quote_results
    WHERE scope != 'pooled' AND greatest(scope, dt::VARCHAR) < (SELECT max(dt) FROM raw_bbo)
    UNION ALL
    SELECT symbol, ts_ms // 1000, 'speed', profit_usdt, roi_pct
    FROM bbo_stream_job
    WHERE readable_time >= (SELECT max(dt) FROM raw_bbo)
)
SELECT symbol, time_sec, layer, count(*) AS signals, max(profit_usdt) AS best_profit_usdt, max(roi_pct) AS best_roi_pct
FROM layers
GROUP BY ALL
