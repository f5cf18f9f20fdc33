-- uses: leg_waits
SELECT symbol, horizon_sec, count(*) AS opportunities, count(*) FILTER (in_time) AS confirmed,
       count(*) FILTER (in_time) / count(*) AS confirmed_share,
       sum(if(in_time, profit_depth_500_usdt, 0)) AS confirmed_profit_usdt
FROM (SELECT *, buy_wait_sec <= horizon_sec AND sell_wait_sec <= horizon_sec AS in_time
      FROM (SELECT *, unnest([0, 1, 5, 10, 20, 60]) AS horizon_sec FROM leg_waits))
GROUP BY ALL
