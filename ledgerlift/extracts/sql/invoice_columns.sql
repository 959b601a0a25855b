-- The columns of the invoice table, taken from a relation named chosen.
SELECT tenant, ID, Agenda, TypDokladu, CisloDokladu, Datum, RefCin, KodCinnost, Cinnost, RefStr,
       KodStredisko, Stredisko, RelStorn, RefAD, Kod, SText, VCislo, Mnozstvi, Prenes, KcJedn,
       Sleva, Kc, Firma, RefZeme, KodZeme
FROM chosen
