-- The tasks with their defaults filled in. Of the possible keys it knows ID, Kod, IDS and EAN.
SELECT tenant, task_no, sql_file, replace(sql_file, '.sql', '') AS table_name,
       coalesce(load_mode, 'incremental') AS mode, coalesce(key_column, 'ID') AS key_name,
       coalesce(days_back, tenant_days_back, 7) AS sync_days,
       coalesce(backfill_days_back, 4000) AS backfill_days,
       mode IN ('full', 'incremental') AND CASE
           WHEN sql_file IN ('FA.sql', 'PH.sql', 'SKPP.sql', 'SKPV.sql')
           THEN mode = 'full' OR key_name IN ('ID', 'Kod')
           WHEN sql_file IN ('SKz.sql', 'SKzExtended.sql', 'SKzCeny.sql', 'SKzSarze.sql')
           THEN mode = 'full' OR key_name IN ('IDS', 'EAN')
           ELSE false
       END AS is_valid
FROM sync_tasks
