WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY db_id, kod) AS holding,
           count(DISTINCT refag) OVER (PARTITION BY db_id) AS baskets
    FROM (SELECT DISTINCT db_id, refag, kod FROM {{uncancelled_lines}}
          WHERE agenda = 'PH' AND kod IS NOT NULL)
)
SELECT db_id, a.kod AS kod_a, b.kod AS kod_b, count(*) AS together, a.holding AS baskets_a,
       b.holding AS baskets_b, count(*) * max(a.baskets / (a.holding * b.holding)) AS lift
FROM members a JOIN members b USING (db_id, refag)
WHERE a.kod < b.kod
GROUP BY ALL
HAVING together >= 3
