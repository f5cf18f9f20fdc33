-- uses: venue_spreads
SELECT symbol, now.time_sec, now.gap_bps,
       sum(past.gap_bps * pow(0.5, (now.time_sec - past.time_sec) / 10))
           / sum(pow(0.5, (now.time_sec - past.time_sec) / 10)) AS smoothed_bps
FROM venue_spreads now JOIN venue_spreads past USING (symbol)
WHERE past.time_sec <= now.time_sec
GROUP BY ALL
