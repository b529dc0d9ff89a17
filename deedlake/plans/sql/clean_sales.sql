SELECT line_id, code_postal, arrondissement,
       price AS valeur_fonciere, area AS surface_reelle_bati, prix_m2
FROM (${paris_sales})
