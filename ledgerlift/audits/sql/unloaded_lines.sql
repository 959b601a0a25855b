WITH lines AS (
    SELECT l.db_id, l.agenda, l.id AS line_id, kc, tenant, load_rank,
           CASE WHEN tenant IS NULL THEN 'unknown_database'
                WHEN h.id IS NULL THEN 'no_header'
                WHEN coalesce(datsave, datcreate) IS NULL THEN 'no_change_time'
                WHEN coalesce(datsave, datcreate) < TIMESTAMP '2014-07-19 02:00:00' THEN 'too_old'
                WHEN l.agenda <> 'FA' AND kod IS NULL THEN 'no_item_code' END AS excluded
    FROM doc_lines l
    LEFT JOIN {{ranked_databases}} d ON d.db_id = l.db_id
    LEFT JOIN doc_headers h ON h.db_id = l.db_id AND h.agenda = l.agenda AND h.id = l.refag
)
SELECT db_id, agenda, line_id, coalesce(excluded, 'overwritten') AS reason, kc
FROM lines l
WHERE excluded IS NOT NULL OR EXISTS (
    SELECT 1 FROM lines later
    WHERE later.tenant = l.tenant AND later.agenda = l.agenda AND later.line_id = l.line_id
      AND later.load_rank > l.load_rank AND later.excluded IS NULL
)
