-- uses: bbo_asof_signals
WITH executed AS (
    SELECT s.symbol, delay_ms, profit_usdt, s.ts_ms + delay_ms - least(b.ts_ms, k.ts_ms) <= 2000 AS fresh,
           trade_qty * if(direction = 'Binance->Kraken', k.bid_price - b.ask_price, b.bid_price - k.ask_price)
               AS outcome
    FROM (SELECT *, unnest([100, 500, 1000, 5000]) AS delay_ms FROM bbo_asof_signals) s
    ASOF JOIN (FROM sound_quotes WHERE exchange = 'binance') b ON b.symbol = s.symbol AND b.ts_ms <= s.ts_ms + delay_ms
    ASOF JOIN (FROM sound_quotes WHERE exchange = 'kraken') k ON k.symbol = s.symbol AND k.ts_ms <= s.ts_ms + delay_ms
)
SELECT symbol, delay_ms, count(*) AS signals, count(*) FILTER (fresh) AS priced,
       count(*) FILTER (fresh AND outcome > 0) AS winners, sum(if(fresh, profit_usdt, 0)) AS expected_usdt,
       sum(if(fresh, greatest(outcome, 0), 0)) AS gains_usdt, sum(if(fresh, greatest(-outcome, 0), 0)) AS losses_usdt
FROM executed
GROUP BY ALL
