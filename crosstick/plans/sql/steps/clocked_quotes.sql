-- Each message of the two venues, and whether it is timely by the newest and by the slowest clock.
-- uses: quote_lines
WITH messages AS (
    SELECT DISTINCT msg_id, exchange, arrived_at, ts_ingest_ms AS ts_ms, epoch_ms(arrived_at) - ts_ms AS delay_ms
    FROM quote_lines
    WHERE exchange IN ('binance', 'kraken') AND symbol IS NOT NULL AND ts_ingest_ms IS NOT NULL
), clocked AS (
    SELECT *, max(if(exchange = 'binance' AND delay_ms >= -20000, ts_ms, -1)) OVER so_far AS binance_ms,
           max(if(exchange = 'kraken' AND delay_ms >= -20000, ts_ms, -1)) OVER so_far AS kraken_ms
    FROM messages
    WINDOW so_far AS (ORDER BY arrived_at, msg_id)
)
SELECT msg_id, exchange, delay_ms,
       delay_ms >= -20000 AND ts_ms + 20000 >= greatest(binance_ms, kraken_ms) AS by_newest,
       delay_ms >= -20000 AND ts_ms + 20000 >= least(binance_ms, kraken_ms)
           AND ts_ms + 920000 >= greatest(binance_ms, kraken_ms) AS by_slowest
FROM clocked
