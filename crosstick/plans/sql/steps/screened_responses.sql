-- Every response with its canonical symbol, its payload and the first reason to reject it.
WITH answers AS (
    SELECT *, if(json_valid(body), body, NULL)::JSON AS answer,
           if(venue = 'kraken',
              json_extract(answer, '/result/' || replace(replace(source_symbol, '~', '~0'), '/', '~1')),
              answer) AS payload
    FROM venue_responses LEFT JOIN symbol_map USING (venue, source_symbol)
)
SELECT *, CASE WHEN http_status IS DISTINCT FROM 200 THEN 'http'
               WHEN answer IS NULL THEN 'unreadable'
               WHEN venue = 'kraken' AND json_array_length(answer, '$.error') > 0 THEN 'venue_error'
               WHEN symbol IS NULL THEN 'unmapped'
               WHEN endpoint IN ('bbo', 'depth') AND json_type(payload) = 'OBJECT' THEN NULL
               WHEN endpoint = 'trade' AND json_type(payload) = 'ARRAY' THEN NULL
               ELSE 'shape' END AS reason
FROM answers
