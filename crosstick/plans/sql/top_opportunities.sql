-- uses: pooled_depth_results
SELECT dt,
       row_number() OVER (PARTITION BY dt ORDER BY round(profit_depth_500_usdt, 6) DESC, time_sec, symbol)::INT
           AS place,
       rowkey, symbol, direction, roi_depth_500_pct, profit_depth_500_usdt,
       profit_depth_500_usdt / sum(profit_depth_500_usdt) OVER (PARTITION BY dt) AS day_share
FROM pooled_depth_results
QUALIFY place <= 10
