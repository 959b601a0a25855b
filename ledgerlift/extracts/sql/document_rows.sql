-- The rows of all four document extracts in all registered databases, with no look-back.
SELECT d.tenant, d.db_id, d.db_name, d.slot, d.load_rank,
       h.agenda AS table_name, h.id AS header_id, coalesce(h.datsave, h.datcreate) AS changed_at,
       concat(h.agenda, '-', l.id) AS ID,
       CASE h.agenda WHEN 'FA' THEN 'faktury' WHEN 'PH' THEN 'prodejky'
                     WHEN 'SKPP' THEN 'příjemky' ELSE 'výdejky' END AS Agenda,
       coalesce(kind.label, '(jiné)') AS TypDokladu,
       h.cislo AS CisloDokladu, h.datum::DATE::TIMESTAMP AS Datum,
       coalesce(nullif(l.refcin, 0), nullif(h.refcin, 0))::TEXT AS RefCin,
       activity.ids AS KodCinnost, activity.stext AS Cinnost,
       coalesce(nullif(l.refstr, 0), nullif(h.refstr, 0))::TEXT AS RefStr,
       centre.ids AS KodStredisko, centre.stext AS Stredisko,
       h.refsklad::TEXT AS RefSklad, store.ids AS KodSklad, store.stext AS Sklad,
       h.relstorn::TEXT AS RelStorn, h.refad::TEXT AS RefAD, coalesce(l.aucet, h.aucet) AS AUcet,
       l.kod AS Kod, l.stext AS SText, l.vcislo AS VCislo,
       CASE WHEN NOT isnan(l.mnozstvi) THEN l.mnozstvi END AS Mnozstvi, l.prenes::TEXT AS Prenes,
       l.kcjedn::DOUBLE AS KcJedn, l.sleva::TEXT AS Sleva, l.kc::DOUBLE AS Kc,
       CASE WHEN p.dic IS NOT NULL THEN coalesce(p.firma, p.firma2) END AS Firma,
       p.refzeme::TEXT AS RefZeme, coalesce(country.ids, 'CZ') AS KodZeme,
       h.pozn AS Pozn, h.pozn2 AS Pozn2, payment.ids AS TypUhrady, till.ids AS KodKasa,
       till.stext AS Kasa, h.firma AS Firma_1, h.jmeno AS Jmeno, h.stext AS HlavickaSText
FROM doc_headers h
JOIN {{ranked_databases}} d ON d.db_id = h.db_id
LEFT JOIN doc_lines l ON l.db_id = h.db_id AND l.agenda = h.agenda AND l.refag = h.id
LEFT JOIN {{invoice_types}} kind ON kind.reltpfak = h.reltpfak
LEFT JOIN partners p ON p.db_id = h.db_id AND p.id = h.refad
LEFT JOIN code_lists activity ON activity.db_id = h.db_id AND activity.list_name = 'sCin'
     AND activity.id = coalesce(nullif(l.refcin, 0), nullif(h.refcin, 0))
LEFT JOIN code_lists centre ON centre.db_id = h.db_id AND centre.list_name = 'sStr'
     AND centre.id = coalesce(nullif(l.refstr, 0), nullif(h.refstr, 0))
LEFT JOIN code_lists store
     ON store.db_id = h.db_id AND store.list_name = 'sSklad' AND store.id = h.refsklad
LEFT JOIN code_lists country
     ON country.db_id = h.db_id AND country.list_name = 'sZeme' AND country.id = p.refzeme
LEFT JOIN code_lists payment
     ON payment.db_id = h.db_id AND payment.list_name = 'sFormUh' AND payment.id = h.relforuh
LEFT JOIN code_lists till
     ON till.db_id = h.db_id AND till.list_name = 'Kasa' AND till.id = h.refkasa
WHERE h.agenda = 'FA' OR (h.agenda IN ('PH', 'SKPP', 'SKPV') AND l.kod IS NOT NULL)
