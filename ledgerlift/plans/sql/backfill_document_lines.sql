SELECT tenant, ID, CisloDokladu, Datum, Stredisko, Kod, Mnozstvi, Kc, Firma FROM {{backfilled_rows}}
