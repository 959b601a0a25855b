SELECT tenant, table_name, ID, CisloDokladu, Datum, Kod, Mnozstvi, Kc
FROM {{last_week_rows}} LEFT JOIN sync_metadata USING (tenant, table_name)
WHERE last_max_date IS NULL OR Datum >= last_max_date
QUALIFY row_number() OVER (PARTITION BY tenant, ID ORDER BY header_id DESC) = 1
