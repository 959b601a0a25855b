WITH last_loads AS (
    SELECT *, replace(sql_file, '.sql', '') AS table_name, TIMESTAMP '2025-07-01 02:00:00' AS run_time
    FROM {{sync_all_tenants}} JOIN source_databases USING (tenant)
    WHERE status = 'loaded' AND slot = 0
    QUALIFY task_no = max(task_no) OVER (PARTITION BY tenant, sql_file)
)
SELECT * FROM sync_metadata ANTI JOIN last_loads USING (tenant, table_name)
UNION ALL
SELECT tenant, table_name, run_time,
       (SELECT coalesce(max(Datum), run_time)::DATE FROM {{document_rows}} r
        WHERE r.db_id = l.db_id AND r.table_name = l.table_name
          AND changed_at >= run_time - to_days(days_back)),
       rows_extracted, load_mode, if(old.tenant IS NULL, run_time, created_at), run_time
FROM last_loads l LEFT JOIN sync_metadata old USING (tenant, table_name)
