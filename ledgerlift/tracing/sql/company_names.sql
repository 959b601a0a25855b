SELECT db_id, id, dic, firma, firma2,
       CASE WHEN dic IS NOT NULL THEN coalesce(firma, firma2) END AS company
FROM partners
