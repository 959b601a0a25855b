SELECT install_id, run_count, status, started_at, ended_at, last_success_at
FROM {{log_last_run}}
JOIN (
    SELECT install_id, run_count,
           last(line_time ORDER BY place) FILTER (success IS NOT NULL) AS last_success_at
    FROM {{marked_lines}} GROUP BY ALL
) USING (install_id)
