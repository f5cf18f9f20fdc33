-- Each market's last sound quote of each second.
-- uses: sound_quotes
SELECT * FROM sound_quotes QUALIFY row_number() OVER (PARTITION BY exchange, symbol, time_sec ORDER BY ts_ms DESC) = 1
