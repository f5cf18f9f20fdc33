-- uses: quote_lines
SELECT exchange, symbol, ts_ingest_ms, msg_id, bid_price, bid_qty, ask_price, ask_qty,
       count(*) OVER (PARTITION BY exchange, symbol, ts_ingest_ms) AS copies,
       coalesce(bid_price > 0 AND bid_qty > 0 AND ask_price > 0 AND ask_qty > 0 AND bid_price <= ask_price,
                false) AS sound
FROM quote_lines
WHERE exchange IS NOT NULL AND symbol IS NOT NULL AND ts_ingest_ms IS NOT NULL AND bid_price IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY exchange, symbol, ts_ingest_ms ORDER BY msg_id) = 1
