SELECT tenant, fetched_at, id, row_id, datum, kod, pozn, mnozstvi, cena, kc,
       count(*) OVER (PARTITION BY tenant, fetched_at, id) AS copies
FROM fetched_rows
QUALIFY row_number() OVER (PARTITION BY tenant, fetched_at, id ORDER BY row_id DESC) = 1
