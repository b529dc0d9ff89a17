WITH states AS (
    SELECT code_postal, annee, mois, record_id, produced_at,
           prix_m2_moyen, prix_m2_median, prix_m2_min, prix_m2_max, nb_transactions, surface_moyenne,
           [prix_m2_moyen, prix_m2_median, prix_m2_min, prix_m2_max, nb_transactions,
            surface_moyenne]::VARCHAR AS figures
    FROM (FROM zone_snapshots UNION BY NAME FROM (${conformed_records}))
),
opening AS (
    FROM states
    QUALIFY figures IS DISTINCT FROM lag(figures)
        OVER (PARTITION BY code_postal, annee, mois ORDER BY produced_at NULLS FIRST, record_id)
)
SELECT code_postal, annee, mois, (row_number() OVER in_turn)::INT AS version,
       prix_m2_moyen, prix_m2_median, prix_m2_min, prix_m2_max, nb_transactions, surface_moyenne,
       record_id, produced_at AS valid_from, lead(produced_at) OVER in_turn AS valid_to
FROM opening
WINDOW in_turn AS (PARTITION BY code_postal, annee, mois ORDER BY produced_at NULLS FIRST, record_id)
