-- uses: leg_waits
SELECT rowkey, symbol, time_sec, direction, profit_depth_500_usdt,
       CASE WHEN buy_wait_sec <= 20 THEN 'sell' WHEN sell_wait_sec <= 20 THEN 'buy' ELSE 'both' END AS missing_leg,
       buy_wait_sec, sell_wait_sec
FROM leg_waits
WHERE (buy_wait_sec <= 20 AND sell_wait_sec <= 20) IS NOT TRUE
