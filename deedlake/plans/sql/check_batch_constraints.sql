WITH records AS (${checked_records}), repeated AS (
    SELECT run_id FROM records
    WHERE code_postal IS NOT NULL AND annee IS NOT NULL AND mois IS NOT NULL
    GROUP BY run_id, code_postal, annee, mois HAVING count(*) > 1
), counts AS (
    SELECT run_id,
           count(*) AS n_records,
           (SELECT count(*) FROM zone_batches b WHERE b.run_id = r.run_id) - count(*) AS n_resent,
           count(*) FILTER (code_postal IS NULL OR arrondissement IS NULL
                            OR annee IS NULL OR mois IS NULL) AS n_null_keys,
           (SELECT count(*) FROM repeated k WHERE k.run_id = r.run_id) AS n_repeated_keys,
           count(*) FILTER (is_oversized) AS n_oversized
    FROM records r
    GROUP BY run_id
)
SELECT *, n_null_keys = 0 AND n_repeated_keys = 0 AND n_oversized = 0 AS is_clean FROM counts
