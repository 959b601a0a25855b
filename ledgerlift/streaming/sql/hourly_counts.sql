SELECT date_trunc('hour', line_time) AS hour_start, count(*) AS line_count,
       count(run_start) AS starts, count(success) AS successes, count(failure) AS failures,
       count(error_text) AS errors,
       count(DISTINCT install_id) FILTER (failure IS NOT NULL) AS failing_installations
FROM {{marked_lines}}
WHERE line_time IS NOT NULL
GROUP BY ALL
