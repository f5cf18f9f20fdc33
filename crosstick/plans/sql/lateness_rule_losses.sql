-- uses: broker_messages as raw_bbo, clocked_quotes
SELECT exchange, count(*) AS quotes, count(*) FILTER (delay_ms NOT BETWEEN 0 AND 20000) AS lost_by_broker_clock,
       count(*) FILTER (NOT by_newest) AS lost_by_newest_clock,
       count(*) FILTER (NOT by_slowest) AS lost_by_slowest_clock
FROM clocked_quotes
GROUP BY exchange
