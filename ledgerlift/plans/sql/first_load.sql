SELECT tenant, 'SKPP' AS table_name, 1 AS version, 28 AS column_count, count(ID) AS row_count
FROM source_databases LEFT JOIN {{goods_receipt_lines}} USING (tenant)
WHERE slot = 0
GROUP BY ALL
