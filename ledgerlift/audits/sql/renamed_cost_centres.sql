WITH entries AS (
    SELECT * FROM code_lists JOIN source_databases USING (db_id) WHERE list_name IN ('sStr', 'sCin')
), lines AS (
    SELECT k.*, kc FROM {{lines_and_cost_centres}} k JOIN doc_lines USING (db_id, agenda, id)
)
SELECT o.db_id, o.tenant, o.list_name, o.id AS entry_id, o.stext AS old_label, n.stext AS new_label,
       count(*) AS line_count, coalesce(sum(kc), 0) AS amount
FROM entries o
JOIN entries n ON n.tenant = o.tenant AND n.list_name = o.list_name AND n.id = o.id AND n.slot = 0
JOIN lines l ON l.db_id = o.db_id AND o.id = if(o.list_name = 'sStr', refstr, refcin)
WHERE o.stext IS DISTINCT FROM n.stext
GROUP BY ALL
