SELECT regexp_replace(regexp_replace(error_text, '^\[[^\[\]]+\] ', ''), '\d+', '#', 'g') AS pattern,
       count(*) AS error_count, count(DISTINCT install_id) AS installations,
       min(line_time) AS first_seen, max(line_time) AS last_seen
FROM {{marked_lines}}
WHERE error_text IS NOT NULL
GROUP BY ALL
