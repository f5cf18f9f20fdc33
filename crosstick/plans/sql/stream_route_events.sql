-- uses: feed_lines
WITH amounts AS (
    -- Each message needs, in every outer list, one inner list of nothing but positive numbers.
    SELECT *, j->>'event_type' AS event_type,
           CASE j->>'event_type'
               WHEN 'bbo' THEN [[[j->>'bid_price', j->>'bid_qty', j->>'ask_price', j->>'ask_qty']]]
               WHEN 'trade' THEN [[[j->>'price', j->>'qty']]]
               ELSE [[[entry->>'price', entry->>'qty'] FOR entry IN json_extract(side, '$[*]')
                      IF list_has_all(['OBJECT', 'NULL'], json_type(side, '$[*]'))]
                     FOR side IN [json_extract(j, '$.bids'), json_extract(j, '$.asks')]]
           END AS needs
    FROM feed_lines
), judged AS (
    SELECT *,
           CASE WHEN payload IS NOT NULL AND line IS NULL THEN 'encoding'
                WHEN j IS NULL THEN 'unreadable'
                WHEN (event_type IN ('bbo', 'depth', 'trade')) IS NOT TRUE THEN 'event_type'
                WHEN ((j->>'exchange') IN ('binance', 'kraken')) IS NOT TRUE THEN 'exchange'
                WHEN ((j->>'symbol') != '' AND (j->>'source_symbol') != '' AND (j->>'ingest_id') != '') IS NOT TRUE
                    THEN 'identity'
                WHEN (regexp_full_match(j->>'ts_event_ms', '[0-9]{1,13}')
                      AND regexp_full_match(j->>'ts_ingest_ms', '[0-9]{1,13}')) IS NOT TRUE THEN 'time'
                WHEN event_type = 'trade' AND ((j->>'trade_id') != '' AND (j->>'side') IN ('buy', 'sell')) IS NOT TRUE
                    THEN 'value'
                WHEN NOT list_bool_and([list_bool_or([list_bool_and([
                         (regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                          AND isfinite(TRY_CAST(text AS DOUBLE)) AND TRY_CAST(text AS DOUBLE) > 0) IS TRUE
                         FOR text IN entry]) FOR entry IN need]) IS TRUE FOR need IN needs]) THEN 'value'
           END AS reason
    FROM amounts
)
SELECT msg_id, msg_key,
       'crypto.' || if(reason IS NULL, if(event_type = 'trade', 'trades', event_type), 'deadletter') AS topic,
       reason, octet_length(payload) AS payload_bytes
FROM judged
