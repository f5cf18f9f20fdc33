-- Every quote line with its typed fields.
SELECT msg_id, dt, arrived_at, readable, event_type, exchange, symbol, source_symbol, ingest_id,
       CASE WHEN regexp_full_match(COLUMNS('^ts_'), '[0-9]{1,13}') THEN COLUMNS('^ts_')::BIGINT END,
       CASE WHEN regexp_full_match(COLUMNS('_(price|qty)$'), ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
             AND isfinite(TRY_CAST(COLUMNS('_(price|qty)$') AS DOUBLE))
            THEN TRY_CAST(COLUMNS('_(price|qty)$') AS DOUBLE) END
FROM (
    SELECT *, j IS NOT NULL AS readable,
           j->>'event_type' AS event_type, j->>'exchange' AS exchange, j->>'symbol' AS symbol,
           j->>'source_symbol' AS source_symbol, j->>'ingest_id' AS ingest_id,
           j->>'ts_event_ms' AS ts_event_ms, j->>'ts_ingest_ms' AS ts_ingest_ms,
           j->>'bid_price' AS bid_price, j->>'bid_qty' AS bid_qty,
           j->>'ask_price' AS ask_price, j->>'ask_qty' AS ask_qty
    FROM (SELECT *, if(json_valid(line) AND regexp_matches(line, '^\s*\{'), line, NULL) AS j FROM raw_bbo)
)
