-- uses: quote_lines
SELECT if(exchange IN ('binance', 'kraken'), exchange, 'other') AS venue,
       epoch_ms(arrived_at) // 3600000 * 3600000 AS hour_ms,
       count(*) FILTER (delay BETWEEN 0 AND 20000) AS timely, count(*) FILTER (delay > 20000) AS late,
       count(*) FILTER (delay < 0) AS early, count(*) FILTER (delay IS NULL) AS untimed, max(delay) AS max_delay_ms
FROM (SELECT *, epoch_ms(arrived_at) - ts_ingest_ms AS delay FROM quote_lines)
GROUP BY ALL
