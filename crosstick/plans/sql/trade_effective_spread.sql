-- uses: trades_dedup, sound_quotes
WITH means AS (
    SELECT t.exchange, t.symbol, epoch_ms(t.ts_ingest_ms)::DATE AS dt, count(*) AS trades,
           count(*) FILTER (t.ts_ingest_ms - ts_ms <= 2000) AS matched,
           count(*) FILTER (t.ts_ingest_ms - ts_ms <= 2000 AND price NOT BETWEEN bid_price AND ask_price)
               AS outside_quote,
           sum(qty) FILTER (t.ts_ingest_ms - ts_ms <= 2000) AS weight,
           sum(qty * 20000 * abs(price - mid) / mid) FILTER (t.ts_ingest_ms - ts_ms <= 2000) AS paid,
           sum(qty * 10000 * (ask_price - bid_price) / mid) FILTER (t.ts_ingest_ms - ts_ms <= 2000) AS quoted
    FROM trades_dedup t
    ASOF LEFT JOIN sound_quotes q ON q.exchange = t.exchange AND q.symbol = t.symbol AND ts_ms <= t.ts_ingest_ms
    GROUP BY ALL
)
SELECT * EXCLUDE (weight, paid, quoted), if(paid / weight < 1e-9, 0, paid / weight) AS effective_bps,
       if(quoted / weight < 1e-9, 0, quoted / weight) AS quoted_bps
FROM means
