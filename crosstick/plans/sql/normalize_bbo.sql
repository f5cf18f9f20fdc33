-- uses: screened_responses
SELECT response_id, 'bbo' AS event_type, venue AS exchange, symbol, source_symbol,
       ts_ingest_ms AS ts_event_ms, ts_ingest_ms, ingest_id,
       CASE WHEN regexp_full_match(COLUMNS('_(price|qty)$'), ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
             AND isfinite(TRY_CAST(COLUMNS('_(price|qty)$') AS DOUBLE))
            THEN TRY_CAST(COLUMNS('_(price|qty)$') AS DOUBLE) END
FROM (
    SELECT *, payload->>if(venue = 'kraken', '$.b[0]', '$.bidPrice') AS bid_price,
           payload->>if(venue = 'kraken', '$.b[2]', '$.bidQty') AS bid_qty,
           payload->>if(venue = 'kraken', '$.a[0]', '$.askPrice') AS ask_price,
           payload->>if(venue = 'kraken', '$.a[2]', '$.askQty') AS ask_qty
    FROM screened_responses
    WHERE reason IS NULL AND endpoint = 'bbo'
)
