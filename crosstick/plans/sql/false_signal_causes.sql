-- uses: scoped_quote_results
SELECT symbol, CASE WHEN both_sound IS NOT TRUE THEN 'unsound_quote' WHEN abs(gap_bps) >= 100 THEN 'bad_tick'
                    ELSE 'market' END AS cause,
       count(*) AS opportunities, coalesce(sum(profit_usdt), 0) AS total_profit_usdt, max(roi_pct) AS max_roi_pct
FROM scoped_quote_results
WHERE scope != 'pooled'
GROUP BY ALL
