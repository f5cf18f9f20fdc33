-- uses: archive_lines
SELECT dataset, dt, count(*) AS line_count, count(*) FILTER (bytes = 0) AS empty_lines,
       sum(bytes)::BIGINT AS utf8_bytes, max(bytes) AS longest_bytes
FROM (SELECT *, coalesce(strlen(line), 0) AS bytes FROM archive_lines)
GROUP BY ALL
