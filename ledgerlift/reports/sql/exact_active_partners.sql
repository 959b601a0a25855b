-- The numbers of buying customers, counted exactly.
WITH purchases AS (
    SELECT tenant, date_trunc('month', datum)::DATE AS month_start, refad
    FROM doc_headers JOIN source_databases USING (db_id)
    WHERE coalesce(relstorn, 0) = 0 AND (agenda = 'PH' OR (agenda = 'FA' AND reltpfak = 1))
      AND datum IS NOT NULL AND refad IS NOT NULL
)
SELECT tenant, month_start, count(*) AS header_count, count(DISTINCT refad) AS month_partners,
       (SELECT count(DISTINCT refad) FROM purchases y
        WHERE y.tenant = m.tenant AND date_diff('month', y.month_start, m.month_start) BETWEEN 0 AND 11
       ) AS year_partners
FROM purchases m
GROUP BY tenant, month_start
