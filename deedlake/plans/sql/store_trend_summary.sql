WITH zones AS (FROM zone_snapshots),
periods (annee, mois) AS (VALUES (2025, 5), (2025, 8), (2026, 1))
SELECT * FROM market_snapshots ANTI JOIN periods USING (annee, mois)
UNION ALL BY NAME
SELECT *
FROM (
    SELECT * EXCLUDE (arrdt_plus_hausse, arrdt_plus_baisse,
                      variation_max_pct, variation_min_pct, tendance_moyenne_pct)
    FROM market_snapshots SEMI JOIN periods USING (annee, mois)
) LEFT JOIN (${trend_columns}) USING (annee, mois)
