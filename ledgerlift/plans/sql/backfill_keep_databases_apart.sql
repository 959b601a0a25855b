SELECT tenant, db_id, db_name, load_rank, ID, CisloDokladu, Datum, Sklad, Kod, Mnozstvi, Kc
FROM {{backfill_rows}}
WHERE table_name IN ('SKPP', 'SKPV')
