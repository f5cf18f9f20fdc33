WITH entries AS (
    SELECT *, unnest(cells) AS entry, generate_subscripts(cells, 1) AS position FROM store_puts WHERE rowkey != ''
)
SELECT store_name, rowkey, entry.cell AS cell, entry.val AS val, put_id
FROM entries
WHERE entry.cell IS NOT NULL AND entry.val IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY store_name, rowkey, entry.cell
                           ORDER BY written_at DESC, put_id DESC, position DESC) = 1
