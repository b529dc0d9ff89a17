SELECT line_id, sale_date AS date_mutation, nature_mutation,
       CASE WHEN price IS NOT NULL
            THEN TRY_CAST(replace(valeur_fonciere, ',', '.') AS DECIMAL(15, 2))
       END AS valeur_fonciere,
       adresse_numero, adresse_nom_voie, code AS code_postal, nom_commune, code_departement,
       code_commune, type_local,
       CASE WHEN area IS NOT NULL
            THEN TRY_CAST(replace(surface_reelle_bati, ',', '.') AS DECIMAL(10, 2))
       END AS surface_reelle_bati,
       rooms AS nombre_pieces_principales,
       CASE WHEN lon IS NOT NULL
            THEN TRY_CAST(replace(longitude, ',', '.') AS DECIMAL(10, 6))
       END AS longitude,
       CASE WHEN lat IS NOT NULL
            THEN TRY_CAST(replace(latitude, ',', '.') AS DECIMAL(10, 6))
       END AS latitude,
       TRY_CAST(round_even(prix_m2 * 100, 0) / 100 AS DECIMAL(10, 2)) AS prix_m2,
       year(sale_date)::INT AS annee_mutation, month(sale_date)::INT AS mois_mutation, created_at
FROM (${parsed_lines})
