-- Usable levels, with the quantity and value listed before each.
-- uses: depth_parse
SELECT msg_id, side, level_no, price, qty,
       coalesce(sum(qty) OVER earlier, 0) AS qty_before,
       coalesce(sum(price * qty) OVER earlier, 0) AS value_before
FROM depth_parse
WHERE usable
WINDOW earlier AS (PARTITION BY msg_id, side ORDER BY level_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
