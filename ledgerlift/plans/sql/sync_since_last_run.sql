SELECT tenant, table_name, ID, CisloDokladu, Datum, Kod, Mnozstvi, Kc
FROM {{document_rows}} LEFT JOIN sync_metadata USING (tenant, table_name)
WHERE slot = 0
  AND coalesce(changed_at > last_sync_timestamp, changed_at >= TIMESTAMP '2025-06-24 02:00:00')
QUALIFY row_number() OVER (PARTITION BY tenant, ID ORDER BY header_id DESC) = 1
