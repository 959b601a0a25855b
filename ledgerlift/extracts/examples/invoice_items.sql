-- Items of recently changed invoices, with the customer's VAT id.
-- Invoices without items are added separately, because Spark can spread a very long invoice over
-- several tasks in an inner join, but not in a left join.
WITH invoice AS (
    SELECT FA.ID, FA.Cislo, FA.Datum, FA.DatSave, Ad.DIC
    FROM FA LEFT JOIN Ad ON Ad.ID = FA.RefAD
    WHERE FA.ID IS NOT NULL
      AND (FA.DatSave >= :cutoff OR (FA.DatSave IS NULL AND FA.DatCreate >= :cutoff))
)
SELECT invoice.ID, Cislo, Datum, DatSave, item.ID, Kod, Mnozstvi AS Pocet, KcJedn AS Cena, Sleva, DIC
FROM invoice JOIN fapol AS item ON item.RefAg = invoice.ID
UNION ALL
SELECT ID, Cislo, Datum, DatSave, NULL, NULL, NULL, NULL, NULL, DIC
FROM invoice ANTI JOIN (SELECT DISTINCT RefAg FROM fapol) ON RefAg = ID;
