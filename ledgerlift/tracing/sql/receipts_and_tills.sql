SELECT h.db_id, h.id, refkasa, t.ids AS till_code, t.stext AS till, relforuh, p.ids AS payment_code
FROM doc_headers h
LEFT JOIN code_lists t ON t.db_id = h.db_id AND t.list_name = 'Kasa' AND t.id = refkasa
LEFT JOIN code_lists p ON p.db_id = h.db_id AND p.list_name = 'sFormUh' AND p.id = relforuh
WHERE agenda = 'PH'
