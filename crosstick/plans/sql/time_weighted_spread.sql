-- uses: sound_quotes
WITH standing AS (
    SELECT *, least(ts_ms + 5000, lead(ts_ms) OVER (PARTITION BY exchange, symbol ORDER BY ts_ms)) AS until_ms
    FROM sound_quotes
), pieces AS (
    SELECT *, least(until_ms, minute_ms + 60000) - greatest(ts_ms, minute_ms) AS stood
    FROM (SELECT *, (ts_ms // 60000 + unnest([0, 1])) * 60000 AS minute_ms FROM standing)
)
SELECT exchange, symbol, minute_ms, sum(stood)::BIGINT AS covered_ms, sum(stood * mid) / sum(stood) AS mean_mid,
       sum(stood * 10000 * (ask_price - bid_price) / mid) / sum(stood) AS mean_spread_bps
FROM pieces
WHERE stood > 0
GROUP BY ALL
