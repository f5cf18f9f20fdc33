-- uses: trades_dedup
SELECT exchange, symbol, number + 1 AS first_missing,
       lead(number) OVER (PARTITION BY exchange, symbol ORDER BY number) - 1 AS last_missing,
       last_missing - number AS missing_count
FROM (SELECT DISTINCT exchange, symbol, trade_id::BIGINT AS number
      FROM trades_dedup WHERE regexp_full_match(trade_id, '[0-9]{1,18}'))
QUALIFY missing_count > 0
