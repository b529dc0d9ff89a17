SELECT record_id, run_id, produced_at, code_postal,
       coalesce(arrondissement, 0) AS arrondissement,
       coalesce(annee, 0) AS annee,
       coalesce(mois, 0) AS mois,
       TRY_CAST(round_even(prix_m2_moyen * 100, 0) / 100 AS DECIMAL(10, 2)) AS prix_m2_moyen,
       TRY_CAST(round_even(prix_m2_median * 100, 0) / 100 AS DECIMAL(10, 2)) AS prix_m2_median,
       TRY_CAST(round_even(prix_m2_min * 100, 0) / 100 AS DECIMAL(10, 2)) AS prix_m2_min,
       TRY_CAST(round_even(prix_m2_max * 100, 0) / 100 AS DECIMAL(10, 2)) AS prix_m2_max,
       coalesce(nb_transactions, 0) AS nb_transactions,
       TRY_CAST(round_even(surface_moyenne * 100, 0) / 100 AS DECIMAL(10, 2)) AS surface_moyenne
FROM (${checked_records})
WHERE is_loadable
