-- uses: venue_spreads
WITH priced AS (
    SELECT symbol, fee_bps, trade_qty * buy_price * (1 + fee_bps / 10000) AS outlay,
           trade_qty * (sell_price * (1 - fee_bps / 10000) - buy_price * (1 + fee_bps / 10000)) AS net
    FROM (SELECT *, unnest([0, 1, 2, 5, 10]) AS fee_bps FROM venue_spreads)
)
SELECT symbol, fee_bps, count(*) AS paired_seconds, count(*) FILTER (net > 1e-9) AS signals,
       sum(if(net > 1e-9, net, 0)) AS net_profit_usdt, sum(if(net > 1e-9, outlay, 0)) AS outlay_usdt,
       100 * net_profit_usdt / nullif(outlay_usdt, 0) AS net_roi_pct
FROM priced
GROUP BY symbol, fee_bps
