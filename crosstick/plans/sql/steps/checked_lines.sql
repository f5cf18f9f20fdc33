-- Every archived line with the first rule that it breaks.
-- uses: quote_lines, trade_lines, book_lines, book_tops
WITH lines AS (
    SELECT *, 'bbo' AS dataset, 'bbo' AS own_type,
           bid_price > 0 AND bid_qty > 0 AND ask_price > 0 AND ask_qty > 0 AS values_ok
    FROM quote_lines
    UNION ALL BY NAME
    SELECT *, 'depth' AS dataset, 'depth' AS own_type, best_bid > 0 AND best_ask > 0 AS values_ok
    FROM book_lines LEFT JOIN book_tops USING (msg_id)
    UNION ALL BY NAME
    SELECT *, 'trades' AS dataset, 'trade' AS own_type,
           price > 0 AND qty > 0 AND trade_id != '' AND side IN ('buy', 'sell') AS values_ok
    FROM trade_lines
)
SELECT dataset, msg_id, dt,
       CASE WHEN NOT readable THEN 'unreadable'
            WHEN event_type IS DISTINCT FROM own_type THEN 'event_type'
            WHEN (exchange IN ('binance', 'kraken')) IS NOT TRUE THEN 'exchange'
            WHEN (symbol != '' AND source_symbol != '' AND ingest_id != '') IS NOT TRUE THEN 'identity'
            WHEN ts_event_ms IS NULL OR ts_ingest_ms IS NULL THEN 'time'
            WHEN values_ok IS NOT TRUE THEN 'value' END AS reason
FROM lines
