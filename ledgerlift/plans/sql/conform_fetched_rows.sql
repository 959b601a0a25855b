SELECT row_id::TEXT AS row_id, tenant, strftime(fetched_at, '%Y-%m-%d %H:%M:%S') AS fetched_at,
       id AS ID,
       if(length(x) = 32,
          concat_ws('-', x[7:8] || x[5:6] || x[3:4] || x[1:2], x[11:12] || x[9:10],
                    x[15:16] || x[13:14], x[17:20], x[21:32]),
          x) AS GUID,
       parsed_datum AS Datum, kod AS Kod, pozn AS Pozn, parsed_mnozstvi AS Mnozstvi,
       CASE WHEN NOT isnan(pocet) THEN pocet END AS Pocet, cena::DOUBLE AS Cena,
       sleva::TEXT AS Sleva, parsed_kc AS Kc, relstorn::TEXT AS RelStorn,
       CASE vyrizeno WHEN true THEN 'True' WHEN false THEN 'False' END AS Vyrizeno,
       datdod::TEXT AS DatDod, strftime(datsave, '%Y-%m-%d %H:%M:%S') AS DatSave
FROM (SELECT *, lower(hex(guid)) AS x FROM {{parsed_fetched_rows}})
