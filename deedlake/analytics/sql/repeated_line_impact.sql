WITH numbered AS (
    SELECT code, prix_m2,
           row_number() OVER (
               PARTITION BY date_mutation, nature_mutation, valeur_fonciere, adresse_numero,
                            adresse_nom_voie, code_postal, nom_commune, code_departement,
                            code_commune, type_local, surface_reelle_bati,
                            nombre_pieces_principales, longitude, latitude) AS copy_no
    FROM (${parsed_lines})
    WHERE is_sale
)
SELECT code AS code_postal, count(*) AS n_sales, count(*) FILTER (copy_no = 1) AS n_distinct,
       max(copy_no) AS max_copies, median(prix_m2) AS median_all,
       median(prix_m2) FILTER (copy_no = 1) AS median_distinct
FROM numbered
GROUP BY code
