SELECT row_number() OVER (ORDER BY prix_m2_median DESC NULLS FIRST, code_postal)::INT AS position,
       '2025-12' AS period_label,
       arrondissement, prix_m2_median, prix_m2_moyen, nb_transactions, surface_moyenne,
       printf('%13d | %15.2f | %14.2f | %11d | %14.2f', arrondissement,
              coalesce(prix_m2_median, 0)::DOUBLE, coalesce(prix_m2_moyen, 0)::DOUBLE,
              coalesce(nb_transactions, 0), coalesce(surface_moyenne, 0)::DOUBLE) AS line
FROM zone_snapshots
WHERE annee = 2025 AND mois = 12 AND ${has_paris_code}
QUALIFY position <= 20
