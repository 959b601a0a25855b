WITH lines AS (
    SELECT l.db_id, l.agenda, l.id, coalesce(nullif(l.refcin, 0), nullif(h.refcin, 0)) AS refcin,
           coalesce(nullif(l.refstr, 0), nullif(h.refstr, 0)) AS refstr
    FROM doc_lines l
    JOIN doc_headers h ON h.db_id = l.db_id AND h.agenda = l.agenda AND h.id = l.refag
)
SELECT l.db_id, agenda, l.id, refcin, a.ids AS activity_code, a.stext AS activity,
       refstr, c.ids AS centre_code, c.stext AS centre
FROM lines l
LEFT JOIN code_lists a ON a.db_id = l.db_id AND a.list_name = 'sCin' AND a.id = refcin
LEFT JOIN code_lists c ON c.db_id = l.db_id AND c.list_name = 'sStr' AND c.id = refstr
