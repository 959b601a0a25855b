SELECT tenant, h.refad::TEXT AS RefAD, p.firma AS Firma,
       CASE WHEN datsplat IS NULL THEN 'no_due_date'
            WHEN datsplat::DATE >= DATE '2025-07-02' THEN 'not_due'
            WHEN datsplat::DATE >= DATE '2025-06-02' THEN 'within_30'
            WHEN datsplat::DATE >= DATE '2025-04-03' THEN 'within_90'
            ELSE 'older' END AS Band,
       count(*)::DOUBLE AS Pocet, sum(kclikv)::DOUBLE AS Kc, min(datsplat)::DATE::TIMESTAMP AS Datum
FROM later_doc_headers h
JOIN source_databases d ON d.db_id = h.db_id AND slot = 0
LEFT JOIN later_partners p ON p.db_id = h.db_id AND p.id = h.refad
WHERE agenda = 'FA' AND coalesce(relstorn, 0) = 0 AND reltpfak IN (1, 5, 8) AND kclikv <> 0
GROUP BY ALL
