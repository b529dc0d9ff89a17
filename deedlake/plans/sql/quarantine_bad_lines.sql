SELECT line_id,
       CASE WHEN surface_reelle_bati IS NULL THEN 'area_missing'
            WHEN area IS NULL THEN 'area_unreadable'
            WHEN area NOT BETWEEN 9 AND 500 THEN 'area_range'
            WHEN valeur_fonciere IS NULL THEN 'price_missing'
            WHEN price IS NULL THEN 'price_unreadable'
            WHEN price <= 10000 THEN 'price_floor'
            WHEN code_postal IS NULL THEN 'postal_missing'
            ELSE 'postal_unreadable' END AS reason,
       CASE WHEN reason LIKE 'area%' THEN surface_reelle_bati
            WHEN reason LIKE 'price%' THEN valeur_fonciere
            ELSE code_postal END AS raw_value
FROM (${parsed_lines})
WHERE type_local = 'Appartement' AND nature_mutation = 'Vente' AND NOT is_sale
