-- The lines of uncancelled documents, with what the reports need of their headers.
SELECT l.* REPLACE (coalesce(nullif(l.refcin, 0), nullif(h.refcin, 0)) AS refcin,
                    coalesce(nullif(l.refstr, 0), nullif(h.refstr, 0)) AS refstr),
       datum, refad, reltpfak, refkasa, relforuh, refsklad,
       h.agenda = 'PH' OR (h.agenda = 'FA' AND reltpfak IN (1, 8)) AS is_sale,
       CASE WHEN isfinite(mnozstvi) THEN mnozstvi::TEXT::DECIMAL(19, 4) ELSE 0 END AS quantity
FROM doc_lines l JOIN doc_headers h ON h.db_id = l.db_id AND h.agenda = l.agenda AND h.id = l.refag
WHERE coalesce(relstorn, 0) = 0
