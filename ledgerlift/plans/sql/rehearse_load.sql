SELECT tenant, count(ID) AS rows_extracted, count(DISTINCT ID) AS rows_inserted,
       0::BIGINT AS rows_updated
FROM (SELECT tenant, 'FA' AS table_name FROM source_databases WHERE slot = 0)
LEFT JOIN {{last_week_rows}} USING (tenant, table_name)
GROUP BY ALL
