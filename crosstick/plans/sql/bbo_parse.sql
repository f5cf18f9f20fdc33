-- uses: quote_lines
SELECT msg_id, dt, readable, event_type, exchange, symbol, source_symbol, ingest_id, ts_event_ms, ts_ingest_ms,
       ts_ingest_ms // 1000 AS time_sec, epoch_ms(ts_ingest_ms) AS event_time,
       bid_price, bid_qty, ask_price, ask_qty
FROM quote_lines
