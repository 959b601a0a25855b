SELECT tenant, if(bool_or(t.status = 'failed'), 'failed', 'success') AS status,
       coalesce(string_agg(sql_file[:-5], ',' ORDER BY task_no) FILTER (t.status = 'loaded'), '')
           AS tables_loaded,
       coalesce(sum(rows_extracted), 0)::BIGINT AS rows_loaded,
       bool_or(t.status = 'failed') AS has_error
FROM {{sync_all_tenants}} t
WHERE t.status <> 'skipped' AND regexp_full_match(tenant, '[^\[\]\r\n]+')
GROUP BY tenant
