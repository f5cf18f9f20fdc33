-- uses: venue_spreads
WITH moves AS (
    SELECT symbol, b.time_sec, ln(b.binance_mid / a.binance_mid) AS binance, ln(b.kraken_mid / a.kraken_mid) AS kraken
    FROM venue_spreads a JOIN venue_spreads b USING (symbol)
    WHERE b.time_sec = a.time_sec + 1
)
SELECT symbol, (k.time_sec - b.time_sec)::INT AS lag_sec, count(*) AS samples,
       if(stddev_pop(b.binance) < 1e-9 OR stddev_pop(k.kraken) < 1e-9, NULL, corr(b.binance, k.kraken)) AS correlation
FROM moves b JOIN moves k USING (symbol)
WHERE k.time_sec BETWEEN b.time_sec - 5 AND b.time_sec + 5 AND abs(b.binance) < 0.01 AND abs(k.kraken) < 0.01
GROUP BY ALL
HAVING count(*) >= 10
