-- uses: live_signals
WITH RECURSIVE moments AS MATERIALIZED (
    SELECT symbol, direction, binance_ts_ms AS ts_ms, max(profit_usdt) AS profit FROM live_signals GROUP BY ALL
), alerts AS (
    SELECT symbol, direction, min(ts_ms) AS alert_ms FROM moments GROUP BY ALL
    UNION ALL
    SELECT symbol, direction, min(ts_ms)
    FROM alerts JOIN moments USING (symbol, direction)
    WHERE ts_ms >= alert_ms + 20000
    GROUP BY ALL
)
SELECT a.symbol, a.direction, alert_ms, arg_min(profit, ts_ms) AS profit_usdt, count(*) - 1 AS muted_times
FROM moments m ASOF JOIN alerts a ON a.symbol = m.symbol AND a.direction = m.direction AND ts_ms >= alert_ms
GROUP BY ALL
