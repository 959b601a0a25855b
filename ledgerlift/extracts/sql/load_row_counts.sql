SELECT tenant, db_id, db_name, table_name,
       count(*) FILTER (changed_at >= TIMESTAMP '2014-07-19 02:00:00') AS row_count
FROM (
    SELECT *, unnest(['FA', 'PH', 'SKPP', 'SKPV', 'SKz', 'SKzExtended', 'SKzCeny', 'SKzSarze'])
              AS table_name
    FROM source_databases
)
LEFT JOIN {{extracted_keys}} USING (db_id, table_name)
GROUP BY ALL
