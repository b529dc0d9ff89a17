WITH last_records AS (
    SELECT * EXCLUDE (record_id, run_id, produced_at, arrondissement),
           first_value(arrondissement) OVER turns AS first_district,
           produced_at AS updated_at
    FROM (${conformed_records})
    WINDOW turns AS (PARTITION BY code_postal, annee, mois ORDER BY produced_at, record_id)
    QUALIFY lead(record_id) OVER turns IS NULL
)
SELECT * FROM zone_snapshots ANTI JOIN last_records USING (code_postal, annee, mois)
UNION ALL BY NAME
SELECT last_records.* EXCLUDE (first_district),
       coalesce(stored.arrondissement, first_district) AS arrondissement
FROM last_records LEFT JOIN zone_snapshots stored USING (code_postal, annee, mois)
