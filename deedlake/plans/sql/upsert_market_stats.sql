WITH runs (annee, mois, date_calcul) AS (
    VALUES (2026, 1, TIMESTAMP '2026-01-15 06:00:00'), (2026, 2, TIMESTAMP '2026-02-01 06:00:00')
), batch AS (
    SELECT runs.*, figures.* EXCLUDE (annee, mois) FROM runs, (${curate_market_stats}) figures
)
SELECT * FROM market_snapshots ANTI JOIN batch USING (annee, mois)
UNION ALL BY NAME
SELECT batch.*, arrdt_plus_hausse, arrdt_plus_baisse,
       variation_max_pct, variation_min_pct, tendance_moyenne_pct
FROM batch LEFT JOIN market_snapshots USING (annee, mois)
