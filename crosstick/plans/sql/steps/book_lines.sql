-- Every book line with its typed header; the sides are still JSON.
SELECT msg_id, dt, arrived_at, readable, event_type, exchange, symbol, source_symbol, ingest_id, bids, asks,
       CASE WHEN regexp_full_match(COLUMNS('^ts_'), '[0-9]{1,13}') THEN COLUMNS('^ts_')::BIGINT END
FROM (
    SELECT *, j IS NOT NULL AS readable,
           j->>'event_type' AS event_type, j->>'exchange' AS exchange, j->>'symbol' AS symbol,
           j->>'source_symbol' AS source_symbol, j->>'ingest_id' AS ingest_id,
           j->>'ts_event_ms' AS ts_event_ms, j->>'ts_ingest_ms' AS ts_ingest_ms,
           json_extract(j, '$.bids') AS bids, json_extract(j, '$.asks') AS asks
    FROM (SELECT *, if(json_valid(line) AND regexp_matches(line, '^\s*\{'), line, NULL) AS j FROM raw_depth)
)
