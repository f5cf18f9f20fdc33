-- uses: checked_lines
SELECT dataset, dt, count(*) - count(reason) AS accepted_rows, count(reason) AS rejected_rows
FROM checked_lines
GROUP BY ALL
