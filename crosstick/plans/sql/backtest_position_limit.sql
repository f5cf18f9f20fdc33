-- uses: pooled_depth_results
WITH RECURSIVE moves AS MATERIALIZED (
    SELECT symbol, time_sec, direction, profit_depth_500_usdt AS profit, if(on_binance, 1, -1) AS lots,
           row_number() OVER (PARTITION BY symbol ORDER BY time_sec) AS step
    FROM pooled_depth_results
), played AS (
    SELECT step, symbol, time_sec, direction, true AS taken, lots AS net_lots, profit AS running_profit_usdt
    FROM moves
    WHERE step = 1
    UNION ALL
    SELECT m.step, m.symbol, m.time_sec, m.direction, abs(net_lots + lots) <= 3 AS allowed,
           net_lots + if(allowed, lots, 0), running_profit_usdt + if(allowed, profit, 0)
    FROM played p JOIN moves m ON m.symbol = p.symbol AND m.step = p.step + 1
)
SELECT * EXCLUDE (step) FROM played
