-- uses: screened_responses
WITH texts AS (
    SELECT *, [[entry->>0, entry->>1] FOR entry IN json_extract(payload, '$.bids[*]')] AS bids,
           [[entry->>0, entry->>1] FOR entry IN json_extract(payload, '$.asks[*]')] AS asks
    FROM screened_responses
    WHERE reason IS NULL AND endpoint = 'depth'
), numbers AS (
    SELECT * EXCLUDE (bids, asks),
           [[[CASE WHEN regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                    AND isfinite(TRY_CAST(text AS DOUBLE)) THEN TRY_CAST(text AS DOUBLE) END
              FOR text IN entry] FOR entry IN side] FOR side IN [bids, asks]] AS sides
    FROM texts
)
SELECT response_id, 'depth' AS event_type, venue AS exchange, symbol, source_symbol,
       ts_ingest_ms AS ts_event_ms, ts_ingest_ms, ingest_id, greatest(len(sides[1]), len(sides[2]))::INT AS depth,
       [{'price': entry[1], 'qty': entry[2]} FOR entry IN sides[1]] AS bids,
       [{'price': entry[1], 'qty': entry[2]} FOR entry IN sides[2]] AS asks
FROM numbers
