WITH totals AS (
    SELECT db_id,
           CASE grouping(month_start, refstr, refcin) WHEN 0 THEN 'activity' WHEN 1 THEN 'centre'
                WHEN 3 THEN 'month' ELSE 'database' END AS grain,
           month_start, refstr, refcin, count(*) AS line_count, coalesce(sum(kc), 0) AS amount
    FROM (SELECT *, date_trunc('month', datum)::DATE AS month_start FROM {{uncancelled_lines}})
    WHERE is_sale
    GROUP BY db_id, ROLLUP (month_start, refstr, refcin)
)
SELECT t.db_id, grain, month_start, refstr, refcin, c.ids AS centre_code, a.ids AS activity_code,
       line_count, amount
FROM totals t
LEFT JOIN code_lists c ON c.db_id = t.db_id AND c.list_name = 'sStr' AND c.id = refstr
LEFT JOIN code_lists a ON a.db_id = t.db_id AND a.list_name = 'sCin' AND a.id = refcin
