-- uses: depth_dedup, book_tops, sound_quotes
SELECT d.exchange, d.symbol, d.time_sec, best_bid AS book_bid, best_ask AS book_ask,
       ts_ms - d.ts_ingest_ms AS offset_ms, best_bid - bid_price AS bid_diff, best_ask - ask_price AS ask_diff
FROM depth_dedup d JOIN book_tops USING (msg_id)
LEFT JOIN sound_quotes q ON q.exchange = d.exchange AND q.symbol = d.symbol
     AND ts_ms BETWEEN d.ts_ingest_ms - 1000 AND d.ts_ingest_ms + 1000
WHERE bid_levels > 0 AND ask_levels > 0
QUALIFY row_number() OVER (PARTITION BY d.msg_id ORDER BY abs(offset_ms), offset_ms) = 1
