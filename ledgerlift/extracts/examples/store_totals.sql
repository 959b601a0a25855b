-- Stock cards and stock on hand per store. It needs no look-back.
SELECT store.IDS AS Sklad, count(*) AS Pocet, sum(card.StavZ) AS Mnozstvi
FROM SKz AS card
LEFT JOIN sSklad AS store ON store.ID = card.RefSklad
GROUP BY store.IDS;
