-- uses: trades_dedup
SELECT exchange, symbol, bar_sec, ts_ingest_ms - ts_ingest_ms % (bar_sec * 1000) AS start_ms,
       first(price ORDER BY ts_ingest_ms, ts_event_ms NULLS FIRST, msg_id) AS open_price,
       max(price) AS high_price, min(price) AS low_price,
       last(price ORDER BY ts_ingest_ms, ts_event_ms NULLS FIRST, msg_id) AS close_price,
       count(*) AS trades, sum(qty) AS volume, sum(if(side = 'buy', qty, 0)) AS buy_volume,
       sum(price * qty) / sum(qty) AS vwap
FROM (SELECT *, unnest([60, 3600, 86400]) AS bar_sec FROM trades_dedup)
GROUP BY ALL
