SELECT * REPLACE (db_id::TEXT AS db_id, line_id::TEXT AS line_id,
                  CASE WHEN NOT isnan(Mnozstvi) THEN Mnozstvi END AS Mnozstvi,
                  Prenes::TEXT AS Prenes, KcJedn::DOUBLE AS KcJedn, Sleva::TEXT AS Sleva,
                  Kc::DOUBLE AS Kc)
FROM {{labelled_lines}}
