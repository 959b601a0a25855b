SELECT tenant, ID, CisloDokladu, Datum, Kod, Mnozstvi, Kc, Firma, KodZeme
FROM {{document_rows}}
WHERE slot = 0
QUALIFY row_number() OVER (PARTITION BY tenant, ID ORDER BY header_id DESC) = 1
