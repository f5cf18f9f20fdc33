-- uses: closing_quotes
SELECT symbol, epoch_ms(time_sec * 1000)::DATE AS dt,
       count(*) FILTER (b.exchange != k.exchange) AS both_seconds,
       count(*) FILTER (k.exchange IS NULL) AS binance_only_seconds,
       count(*) FILTER (b.exchange IS NULL) AS kraken_only_seconds, both_seconds / count(*) AS comparable_share
FROM (FROM closing_quotes WHERE exchange = 'binance') b
FULL JOIN (FROM closing_quotes WHERE exchange = 'kraken') k USING (symbol, time_sec)
GROUP BY 1, 2
