-- uses: archive_lines
WITH texts AS (
    SELECT dataset, dt, line, coalesce(trim(line, ' '), '') = '' AS blank, count(*) AS copies
    FROM archive_lines
    GROUP BY ALL
)
SELECT dataset, dt, sum(copies)::BIGINT AS rows_in, sum(if(blank, copies, 0))::BIGINT AS blank_rows,
       sum(if(blank, 0, copies - 1))::BIGINT AS repeats_removed, count(*) FILTER (NOT blank) AS lines_out,
       sum(if(blank, 0, strlen(line)))::BIGINT AS bytes_out
FROM texts
GROUP BY ALL
