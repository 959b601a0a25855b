SELECT install_id, rotation, line_no, event, line_time AS event_time,
       CASE WHEN event <> 'error' THEN nullif(regexp_extract(marker, '^\[([^\]]+)', 1), '') END
           AS tenant,
       CASE event WHEN 'table_started' THEN nullif(regexp_extract(marker, '\] ([^ ]+) / ', 1), '')
                  WHEN 'table_loaded' THEN nullif(regexp_extract(marker, '\] ✓ ([^ ]+) / ', 1), '')
       END AS db_name,
       CASE event WHEN 'table_started' THEN started_name WHEN 'table_loaded' THEN loaded_name END
           AS table_name,
       CASE event WHEN 'table_started' THEN logged_days END AS days_back,
       CASE event WHEN 'table_loaded' THEN logged_rows END AS row_count,
       CASE WHEN event IN ('success', 'failure')
            THEN regexp_extract(marker, '([\d.]+) ?s\pL*$', 1)::DOUBLE END AS seconds,
       CASE event WHEN 'error' THEN marker END AS message
FROM (
    SELECT *,
           unnest(['start', 'table_started', 'table_loaded', 'success', 'failure', 'error']) AS event,
           unnest([run_start, table_started, table_loaded, success, failure, error_text]) AS marker
    FROM {{marked_lines}}
)
WHERE marker IS NOT NULL
