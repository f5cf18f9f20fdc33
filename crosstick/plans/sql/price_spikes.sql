-- uses: sound_quotes
SELECT exchange, symbol, ts_ingest_ms, mid, count(*) OVER recent AS neighbours, median(mid) OVER recent AS median_mid,
       100 * (mid - median_mid) / median_mid AS deviation_pct
FROM sound_quotes
WINDOW recent AS (PARTITION BY exchange, symbol ORDER BY ts_ms RANGE BETWEEN 30000 PRECEDING AND 1 PRECEDING)
QUALIFY neighbours >= 5 AND abs(deviation_pct) > 2 + 1e-9
