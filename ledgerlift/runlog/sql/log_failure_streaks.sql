WITH runs AS (
    SELECT *, row_number() OVER history AS turn, lag(status, 1, 'success') OVER history AS before,
           count(*) OVER (PARTITION BY install_id, tenant) AS turns
    FROM {{log_runs}}
    WINDOW history AS (PARTITION BY install_id, tenant ORDER BY run_no)
)
SELECT f.install_id, f.run_no AS first_run_no, f.tenant,
       coalesce(s.turn, f.turns + 1) - f.turn AS run_count, f.started_at AS began_at,
       s.turn IS NOT NULL AS recovered, s.started_at AS recovered_at
FROM runs f
LEFT JOIN runs s ON s.install_id = f.install_id AND s.tenant IS NOT DISTINCT FROM f.tenant
     AND s.turn > f.turn AND s.status = 'success'
WHERE f.status <> 'success' AND f.before = 'success'
QUALIFY row_number() OVER (PARTITION BY f.install_id, f.run_no ORDER BY s.turn) = 1
