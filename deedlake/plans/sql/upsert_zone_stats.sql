WITH batch AS (${curate_zone_stats})
SELECT * FROM zone_snapshots ANTI JOIN batch USING (code_postal, annee, mois)
UNION ALL BY NAME
SELECT batch.* EXCLUDE (position, arrondissement),
       coalesce(stored.arrondissement, batch.arrondissement) AS arrondissement,
       TIMESTAMP '2026-01-15 06:00:00' AS updated_at
FROM batch LEFT JOIN zone_snapshots stored USING (code_postal, annee, mois)
