-- uses: quote_lines
SELECT * FROM quote_lines
WHERE epoch_ms(arrived_at) - ts_ingest_ms BETWEEN 0 AND 20000
  AND exchange IN ('binance', 'kraken') AND symbol IS NOT NULL
