WITH zones AS (${upsert_zone_stats})
SELECT * FROM market_snapshots WHERE NOT (annee = 2026 AND mois = 1)
UNION ALL BY NAME
SELECT *, TIMESTAMP '2026-01-31 23:55:00' AS date_calcul
FROM (${curate_market_stats}) LEFT JOIN (${trend_columns}) USING (annee, mois)
