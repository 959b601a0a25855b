SELECT db_id, id AS line_id,
       CASE agenda WHEN 'FA' THEN 'faktury' WHEN 'PH' THEN 'prodejky'
                   WHEN 'SKPP' THEN 'příjemky' WHEN 'SKPV' THEN 'výdejky' END AS Agenda,
       kod AS Kod, stext AS SText, vcislo AS VCislo, mnozstvi AS Mnozstvi, prenes AS Prenes,
       kcjedn AS KcJedn, sleva AS Sleva, kc AS Kc
FROM doc_lines
