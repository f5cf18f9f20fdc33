-- uses: archive_lines, scoped_job_rows
WITH days AS (
    SELECT dt, count(*) FILTER (dataset = 'bbo') AS quotes, count(*) FILTER (dataset = 'depth') AS books,
           count(*) FILTER (dataset = 'trades') AS trades
    FROM archive_lines
    GROUP BY dt
), inputs AS (
    SELECT dt, unnest(['bbo', 'depth', 'confirm']) AS job, unnest([quotes, books, books + trades]) AS input_rows,
           unnest([quotes, books, least(books, trades)]) AS scarcest
    FROM days
)
SELECT i.job, i.dt,
       CASE WHEN scarcest = 0 THEN 'no_input' WHEN count(rowkey) = 0 THEN 'no_result' ELSE 'written' END AS status,
       input_rows, count(rowkey) AS history_rows, count(DISTINCT rowkey) AS keyed_rows
FROM inputs i LEFT JOIN scoped_job_rows r ON r.job = i.job AND r.scope = i.dt
GROUP BY i.job, i.dt, scarcest, input_rows
