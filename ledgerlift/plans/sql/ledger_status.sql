SELECT tenant,
       (row_number() OVER (PARTITION BY tenant ORDER BY updated_at DESC NULLS LAST, table_name))::INT
           AS list_no,
       table_name, last_sync_timestamp, last_max_date, records_synced, sync_mode, updated_at
FROM sync_metadata
