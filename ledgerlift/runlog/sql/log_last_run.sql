SELECT install_id, coalesce(status, 'no_run') AS status, started_at, ended_at, seconds,
       coalesce(table_names, '') AS tables_started, coalesce(error_count, 0) AS error_count
FROM (
    SELECT install_id, max(run_no) AS run_no,
           string_agg(started_name, ',' ORDER BY place) FILTER (run_no = run_count AND run_no > 0)
               AS table_names
    FROM {{marked_lines}} GROUP BY ALL
)
LEFT JOIN {{log_runs}} USING (install_id, run_no)
