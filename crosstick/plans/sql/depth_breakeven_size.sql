-- uses: matched_lots
SELECT symbol, time_sec, direction, max(reached) AS book_qty, sum(taken) AS breakeven_qty,
       sum(taken * ask) AS breakeven_cost_usdt
FROM (SELECT *, if(profit_after >= 0, qty, greatest(qty + profit_after / (ask - bid), 0)) AS taken FROM matched_lots)
GROUP BY ALL
