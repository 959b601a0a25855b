WITH lines AS (
    SELECT * FROM {{uncancelled_lines}} WHERE kod IS NOT NULL AND vcislo IS NOT NULL
), receipts AS (
    SELECT db_id, kod, vcislo, refad AS supplier FROM lines WHERE agenda = 'SKPP'
    QUALIFY row_number() OVER (PARTITION BY db_id, kod, vcislo ORDER BY datum NULLS LAST, refag) = 1
)
SELECT db_id, kod, vcislo, agenda, refad AS recipient, count(DISTINCT refag) AS document_count,
       sum(quantity) AS quantity, min(datum)::DATE AS first_date, max(datum)::DATE AS last_date,
       supplier
FROM lines LEFT JOIN receipts USING (db_id, kod, vcislo)
WHERE agenda IN ('PH', 'SKPV') OR (agenda = 'FA' AND reltpfak = 1)
GROUP BY ALL
