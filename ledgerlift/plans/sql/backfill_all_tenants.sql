WITH numbered AS (
    SELECT *, (row_number() OVER (PARTITION BY tenant ORDER BY load_rank, task_no))::INT AS step_no
    FROM {{resolved_tasks}} JOIN {{ranked_databases}} USING (tenant)
), steps AS (
    SELECT *, min(step_no) FILTER (NOT is_valid) OVER (PARTITION BY tenant) AS first_invalid
    FROM numbered
), sizes AS (
    SELECT tenant, step_no, count(*) AS row_count
    FROM steps JOIN {{extracted_keys}} USING (db_id, table_name)
    WHERE changed_at >= TIMESTAMP '2025-07-01 02:00:00' - to_days(backfill_days)
    GROUP BY ALL
)
SELECT tenant, step_no, db_id, db_name, task_no, sql_file,
       CASE mode WHEN 'full' THEN 'append' WHEN 'incremental' THEN mode END AS write_mode,
       backfill_days AS days_back,
       CASE WHEN step_no = first_invalid THEN 'failed' WHEN step_no > first_invalid THEN 'not_run'
            ELSE 'loaded' END AS status,
       CASE status WHEN 'loaded' THEN coalesce(row_count, 0) END AS rows_extracted
FROM steps LEFT JOIN sizes USING (tenant, step_no)
