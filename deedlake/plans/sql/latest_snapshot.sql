SELECT *,
       (SELECT count(*) FROM zone_snapshots) AS zone_rows,
       (SELECT count(*) FROM zone_snapshots z WHERE z.annee = m.annee AND z.mois = m.mois)
           AS zone_rows_in_period
FROM market_snapshots m
ORDER BY date_calcul DESC NULLS FIRST, annee DESC, mois DESC
LIMIT 1
