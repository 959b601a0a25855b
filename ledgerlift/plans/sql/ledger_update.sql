WITH loads AS (
    SELECT tenant, t.table_name, TIMESTAMP '2025-07-01 02:00:00' AS run_time,
           coalesce(max(Datum)::DATE, DATE '2025-07-01') AS mark, count(k.db_id) AS row_count
    FROM (
        SELECT *, unnest(['FA', 'PH', 'SKPP', 'SKPV', 'SKz']) AS table_name
        FROM source_databases WHERE slot = 0
    ) t
    LEFT JOIN {{extracted_keys}} k ON k.db_id = t.db_id AND k.table_name = t.table_name
         AND changed_at >= TIMESTAMP '2025-06-24 02:00:00'
    GROUP BY ALL
)
SELECT * FROM sync_metadata ANTI JOIN loads USING (tenant, table_name)
UNION ALL
SELECT tenant, table_name, run_time, mark, row_count, if(table_name = 'SKz', 'full', 'incremental'),
       if(old.tenant IS NULL, run_time, created_at), run_time
FROM loads LEFT JOIN sync_metadata old USING (tenant, table_name)
