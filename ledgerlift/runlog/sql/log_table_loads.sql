SELECT install_id, rotation, line_no, started_name AS table_name, line_time AS started_at,
       coalesce(lead(loaded_name) OVER log = started_name, false) AS finished,
       CASE WHEN finished THEN date_diff('second', line_time, lead(line_time) OVER log) END
           AS seconds,
       CASE WHEN finished THEN lead(logged_rows) OVER log END AS row_count,
       CASE WHEN seconds > 0 THEN row_count / seconds END AS rows_per_second
FROM {{marked_lines}}
WHERE coalesce(run_start, table_started, table_loaded) IS NOT NULL
WINDOW log AS (PARTITION BY install_id ORDER BY place)
QUALIFY started_name IS NOT NULL
