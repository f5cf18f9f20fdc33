-- The best usable prices of each book message that has any.
-- uses: ladders
SELECT msg_id, max(price) FILTER (side = 'bid') AS best_bid, min(price) FILTER (side = 'ask') AS best_ask
FROM ladders
GROUP BY msg_id
