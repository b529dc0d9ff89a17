SELECT left(code_postal, 2) AS dept, annee, mois, count(*) AS n_zones,
       first(code_postal ORDER BY variation_pct DESC, code_postal) AS code_plus_hausse,
       first(code_postal ORDER BY variation_pct, code_postal) AS code_plus_baisse,
       max(variation_pct) AS variation_max_pct, min(variation_pct) AS variation_min_pct,
       ${mean_change} AS tendance_moyenne_pct
FROM (${like_for_like_trend})
WHERE variation_pct IS NOT NULL
GROUP BY 1, 2, 3
