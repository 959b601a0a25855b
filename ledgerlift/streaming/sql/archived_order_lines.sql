SELECT DISTINCT row_id, tenant, fetched_at, id, datum, kod, mnozstvi, cena, kc FROM fetched_rows
