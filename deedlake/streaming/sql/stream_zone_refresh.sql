WITH stored AS (
    SELECT * EXCLUDE (updated_at) FROM zone_snapshots WHERE annee = 2026 AND mois = 1
), batch AS (
    SELECT code_postal, arrondissement, 2026 AS annee, 1 AS mois, ${zone_figures}
    FROM (${sales})
    WHERE code_departement = '75' AND ${has_paris_code}
    GROUP BY code_postal, arrondissement
)
SELECT * FROM stored ANTI JOIN batch USING (code_postal)
UNION ALL BY NAME
SELECT batch.* REPLACE (coalesce(stored.arrondissement, batch.arrondissement) AS arrondissement)
FROM batch LEFT JOIN stored USING (code_postal)
