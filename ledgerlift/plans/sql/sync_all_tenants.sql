WITH steps AS (
    SELECT t.*, db_id,
           min(task_no) FILTER (NOT is_valid) OVER (PARTITION BY t.tenant) AS first_invalid,
           CASE WHEN db_id IS NULL THEN 'skipped' WHEN task_no = first_invalid THEN 'failed'
                WHEN task_no > first_invalid THEN 'not_run' ELSE 'loaded' END AS status
    FROM {{resolved_tasks}} t LEFT JOIN source_databases d ON d.tenant = t.tenant AND slot = 0
), sizes AS (
    SELECT tenant, task_no, count(*) AS row_count,
           count(DISTINCT [CASE key_name WHEN 'ID' THEN ID WHEN 'Kod' THEN Kod
                                         WHEN 'IDS' THEN IDS ELSE EAN END]) AS key_count
    FROM steps JOIN {{extracted_keys}} USING (db_id, table_name)
    WHERE changed_at >= TIMESTAMP '2025-07-01 02:00:00' - to_days(sync_days)
    GROUP BY ALL
)
SELECT tenant, task_no, sql_file, mode AS load_mode, sync_days AS days_back, status,
       CASE status WHEN 'loaded' THEN coalesce(row_count, 0) END AS rows_extracted,
       CASE status WHEN 'loaded' THEN coalesce(if(mode = 'full', row_count, key_count), 0) END
           AS rows_published
FROM steps LEFT JOIN sizes USING (tenant, task_no)
