WITH numbers AS (
    SELECT DISTINCT tenant, agenda, regexp_replace(cislo, '\d+$', '') AS series,
           regexp_extract(cislo, '\d+$')::BIGINT AS number
    FROM doc_headers JOIN source_databases USING (db_id)
    WHERE length(regexp_extract(cislo, '\d+$')) BETWEEN 1 AND 18
)
SELECT tenant, agenda, series, number + 1 AS gap_from,
       lead(number) OVER (PARTITION BY tenant, agenda, series ORDER BY number) - 1 AS gap_to,
       gap_to - gap_from + 1 AS missing
FROM numbers
QUALIFY missing > 0
