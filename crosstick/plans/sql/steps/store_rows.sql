-- Each stored key with its cells as a map.
-- uses: store_upsert
SELECT store_name, rowkey, split_part(rowkey, '|', 1) AS key_symbol,
       CASE WHEN regexp_full_match(rowkey, '[^|]+\|[0-9]{1,13}') THEN split_part(rowkey, '|', 2)::BIGINT END AS key_ms,
       map_from_entries(list((cell, val))) AS cells
FROM store_upsert
GROUP BY store_name, rowkey
