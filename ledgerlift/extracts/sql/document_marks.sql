SELECT tenant, table_name, coalesce(max(Datum)::DATE, DATE '2025-07-01') AS last_max_date
FROM (SELECT tenant, unnest(['FA', 'PH', 'SKPP', 'SKPV']) AS table_name
      FROM source_databases WHERE slot = 0)
LEFT JOIN {{last_week_rows}} USING (tenant, table_name)
GROUP BY ALL
