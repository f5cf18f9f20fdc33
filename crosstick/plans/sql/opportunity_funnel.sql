-- uses: scoped_book_pairs, book_tops, pooled_depth_results, confirm_summary
WITH stages AS (
    SELECT p.symbol, epoch_ms(p.ts_ms)::DATE AS dt, revenue * 0.999 - cost_used_usdt * 1.001 AS net,
           CASE WHEN (b.best_bid > k.best_ask OR k.best_bid > b.best_ask) IS NOT TRUE THEN 0
                WHEN o.rowkey IS NULL THEN 1
                WHEN c.rowkey IS NULL THEN 2
                WHEN net <= 1e-9 THEN 3
                ELSE 4 END AS reached
    FROM scoped_book_pairs p
    LEFT JOIN book_tops b ON b.msg_id = p.binance_msg_id
    LEFT JOIN book_tops k ON k.msg_id = p.kraken_msg_id
    LEFT JOIN pooled_depth_results o ON o.symbol = p.symbol AND o.ts_ms = p.ts_ms
    LEFT JOIN confirm_summary c ON c.rowkey = o.rowkey
    WHERE p.scope = 'pooled'
)
SELECT symbol, dt, count(*) AS pairs, count(*) FILTER (reached >= 1) AS top_crossed,
       count(*) FILTER (reached >= 2) AS profitable, count(*) FILTER (reached >= 3) AS confirmed,
       count(*) FILTER (reached = 4) AS after_fee, sum(if(reached = 4, net, 0)) AS after_fee_profit_usdt
FROM stages
GROUP BY ALL
