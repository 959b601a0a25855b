SELECT tenant, ID, Agenda, CisloDokladu, Datum, RefCin, KodCinnost, Cinnost, RefStr, KodStredisko,
       Stredisko, RelStorn, RefAD, Kod, SText, VCislo, Mnozstvi, KcJedn, Sleva, Kc, Firma, RefZeme,
       KodZeme, Pozn, Pozn2, TypUhrady, KodKasa, Kasa, Firma_1, Jmeno, HlavickaSText
FROM {{last_week_rows}}
WHERE table_name = 'PH'
