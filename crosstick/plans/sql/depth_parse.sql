-- uses: book_lines
WITH sides AS (
    SELECT DISTINCT msg_id, exchange, symbol, ts_ingest_ms,
           unnest(['bid', 'ask']) AS side, unnest([bids, asks]) AS levels
    FROM book_lines
), lists AS (
    SELECT *, json_extract(levels, '$[*]') AS entries
    FROM sides
    WHERE list_has_all(['OBJECT', 'NULL'], json_type(levels, '$[*]'))
), texts AS (
    SELECT *, entry->>'price' AS price, entry->>'qty' AS qty
    FROM (SELECT * EXCLUDE (levels, entries), unnest(entries) AS entry,
                 generate_subscripts(entries, 1)::INT AS level_no FROM lists)
), typed AS (
    SELECT msg_id, side, level_no, exchange, symbol, ts_ingest_ms,
           CASE WHEN regexp_full_match(COLUMNS('^(price|qty)$'), ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                 AND isfinite(TRY_CAST(COLUMNS('^(price|qty)$') AS DOUBLE))
                THEN TRY_CAST(COLUMNS('^(price|qty)$') AS DOUBLE) END
    FROM texts
)
SELECT *, coalesce(price > 0 AND qty > 0, false) AS usable FROM typed
