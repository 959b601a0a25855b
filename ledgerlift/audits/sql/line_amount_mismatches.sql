SELECT db_id, agenda, id AS line_id, kod, kc,
       mnozstvi * kcjedn * (1 - coalesce(sleva, 0) / 100) AS expected
FROM doc_lines
WHERE isfinite(mnozstvi) AND round(abs(kc - expected), 4) > 0.02
