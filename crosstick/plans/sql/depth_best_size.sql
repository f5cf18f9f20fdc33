-- uses: matched_lots
SELECT symbol, time_sec, direction, sum(qty) AS base_qty, sum(qty * ask) AS cost_usdt,
       sum(qty * (bid - ask)) AS profit_usdt, 100 * profit_usdt / cost_usdt AS roi_pct
FROM matched_lots
WHERE bid > ask
GROUP BY symbol, time_sec, direction
