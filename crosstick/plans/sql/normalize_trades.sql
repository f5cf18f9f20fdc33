-- uses: screened_responses
WITH entries AS (
    SELECT *, venue = 'kraken' AS by_position, unnest(json_extract(payload, '$[*]')) AS entry,
           generate_subscripts(json_extract(payload, '$[*]'), 1)::INT AS item_no
    FROM screened_responses
    WHERE reason IS NULL AND endpoint = 'trade'
), texts AS (
    SELECT *, entry->>if(by_position, '$[0]', '$.price') AS price, entry->>if(by_position, '$[1]', '$.qty') AS qty,
           entry->>'$[2]' AS seconds, entry->>'$.time' AS millis, entry->>if(by_position, '$[6]', '$.id') AS id,
           json_extract(entry, if(by_position, '$[3]', '$.isBuyerMaker'))::VARCHAR AS flag
    FROM entries
), typed AS (
    SELECT * EXCLUDE (price, qty, seconds),
           CASE WHEN regexp_full_match(COLUMNS('^(price|qty|seconds)$'), ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                 AND isfinite(TRY_CAST(COLUMNS('^(price|qty|seconds)$') AS DOUBLE))
                THEN TRY_CAST(COLUMNS('^(price|qty|seconds)$') AS DOUBLE) END
    FROM texts
)
SELECT response_id, item_no, 'trade' AS event_type, venue AS exchange, symbol, source_symbol,
       CASE WHEN by_position THEN TRY_CAST(round(seconds * 1000) AS BIGINT)
            WHEN regexp_full_match(millis, '[0-9]{1,13}') THEN millis::BIGINT END AS ts_event_ms,
       ts_ingest_ms, ingest_id, if(regexp_full_match(id, '[0-9]+'), id, NULL) AS trade_id, price, qty,
       CASE flag WHEN if(by_position, '"s"', 'true') THEN 'sell' WHEN if(by_position, '"b"', 'false') THEN 'buy' END
           AS side
FROM typed
