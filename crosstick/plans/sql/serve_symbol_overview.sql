-- uses: store_rows
WITH entries AS (
    SELECT *, cells[CASE store_name WHEN 'bbo_signals' THEN 'signal:profit_usdt'
                                    WHEN 'bbo_results' THEN 'profit_metrics:profit'
                                    ELSE 'profit_metrics:profit_depth_500_usdt' END] AS text,
           CASE WHEN regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                 AND isfinite(TRY_CAST(text AS DOUBLE)) THEN TRY_CAST(text AS DOUBLE) END AS profit
    FROM store_rows
    WHERE key_ms IS NOT NULL
)
SELECT store_name, key_symbol AS symbol, count(*) OVER same AS key_count, key_ms AS latest_ms,
       cells['info:dir'] AS latest_direction, profit AS latest_profit,
       coalesce(sum(profit) OVER same, 0) AS total_profit
FROM entries
WINDOW same AS (PARTITION BY store_name, key_symbol)
QUALIFY row_number() OVER (same ORDER BY key_ms DESC, rowkey DESC) = 1
