-- Unpaid issued invoices by customer and by how long they are overdue.
-- DatSplat and KcLikv are columns of FA that no built-in extract uses.
WITH unpaid AS (
    SELECT RefAD, DatSplat, KcLikv, datediff(to_date(:as_of), to_date(DatSplat)) AS days_overdue
    FROM FA
    WHERE (RelStorn IS NULL OR RelStorn = 0) AND RelTpFak IN (1, 5, 8) AND KcLikv <> 0
), aged AS (
    SELECT RefAD,
           CASE WHEN days_overdue IS NULL THEN 'no_due_date'
                WHEN days_overdue <= 0 THEN 'not_due'
                WHEN days_overdue <= 30 THEN 'within_30'
                WHEN days_overdue <= 90 THEN 'within_90'
                ELSE 'older' END AS Band,
           count(*) AS Pocet, sum(KcLikv) AS Kc, to_date(min(DatSplat)) AS Datum
    FROM unpaid
    GROUP BY ALL
)
SELECT aged.RefAD, AD.Firma, Band, Pocet, Kc, aged.Datum
FROM aged LEFT JOIN AD ON AD.ID = aged.RefAD;
