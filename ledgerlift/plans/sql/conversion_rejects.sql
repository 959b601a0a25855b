SELECT DISTINCT row_id, column_name, tenant, fetched_at, id, raw_value
FROM (
    SELECT *, unnest(['Datum', 'Mnozstvi', 'Kc']) AS column_name,
           unnest([datum, mnozstvi, kc]) AS raw_value,
           unnest([parsed_datum IS NULL, parsed_mnozstvi IS NULL, parsed_kc IS NULL]) AS lost
    FROM {{parsed_fetched_rows}}
)
WHERE lost AND raw_value IS NOT NULL
