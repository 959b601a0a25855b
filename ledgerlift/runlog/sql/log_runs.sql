WITH lines AS {{marked_lines}}, runs AS (
    SELECT install_id, run_no, min(place) AS first_place,
           max(place) FILTER (coalesce(success, failure) IS NOT NULL) AS deciding_place,
           count(*) AS line_count, count(table_started) AS tables_started,
           count(table_loaded) AS tables_loaded, sum(logged_rows)::BIGINT AS rows_loaded,
           count(error_text) AS error_count
    FROM lines WHERE run_no > 0 GROUP BY ALL
)
SELECT r.install_id, r.run_no, nullif(regexp_extract(s.run_start, '^\[([^\]]+)', 1), '') AS tenant,
       CASE WHEN e.failure IS NOT NULL THEN 'failed' WHEN e.success IS NOT NULL THEN 'success'
            ELSE 'unfinished' END AS status,
       s.line_time AS started_at, e.line_time AS ended_at, e.logged_seconds AS seconds,
       line_count, tables_started, tables_loaded, rows_loaded, error_count
FROM runs r
JOIN lines s ON s.install_id = r.install_id AND s.place = first_place
LEFT JOIN lines e ON e.install_id = r.install_id AND e.place = deciding_place
