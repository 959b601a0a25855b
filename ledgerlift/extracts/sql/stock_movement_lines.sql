SELECT tenant, ID, Agenda, CisloDokladu, Datum, RefCin, KodCinnost, Cinnost, RefStr, KodStredisko,
       Stredisko, RefSklad, KodSklad, Sklad, RelStorn, RefAD, AUcet, Kod, SText, VCislo, Mnozstvi,
       Prenes, KcJedn, Sleva, Kc, Firma, RefZeme, KodZeme
FROM {{last_week_rows}}
WHERE table_name IN ('SKPP', 'SKPV')
