-- For each route between pooled books, the lots in which cheapest asks meet highest bids, with running totals.
-- uses: scoped_book_pairs, ladders
WITH sorted AS (
    SELECT msg_id, side, price,
           sum(sum(qty)) OVER (PARTITION BY msg_id, side ORDER BY if(side = 'ask', price, -price)) AS upto
    FROM ladders
    GROUP BY msg_id, side, price
), spans AS (
    SELECT *, lag(upto, 1, 0) OVER (PARTITION BY msg_id, side ORDER BY upto) AS start FROM sorted
), lots AS (
    SELECT symbol, ts_ms // 1000 AS time_sec, direction, a.price AS ask, b.price AS bid,
           least(a.upto, b.upto) AS reached, reached - greatest(a.start, b.start) AS qty
    FROM (SELECT *, unnest(['Binance -> Kraken', 'Kraken -> Binance']) AS direction,
                 unnest([binance_msg_id, kraken_msg_id]) AS buy_id, unnest([kraken_msg_id, binance_msg_id]) AS sell_id
          FROM scoped_book_pairs WHERE scope = 'pooled')
    JOIN spans a ON a.msg_id = buy_id AND a.side = 'ask'
    JOIN spans b ON b.msg_id = sell_id AND b.side = 'bid'
    WHERE qty > 0
)
SELECT *, sum(qty * (bid - ask)) OVER (PARTITION BY symbol, time_sec, direction ORDER BY reached) AS profit_after
FROM lots
QUALIFY max(bid - ask) OVER (PARTITION BY symbol, time_sec, direction) > 0
