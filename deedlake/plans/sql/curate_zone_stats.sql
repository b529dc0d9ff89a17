SELECT code_postal, arrondissement, 2026 AS annee, 1 AS mois, ${zone_figures},
       row_number() OVER (ORDER BY arrondissement, code_postal)::INT AS position
FROM (${paris_sales})
GROUP BY code_postal, arrondissement
