-- The five trend columns of every period of `zones` that has a change.
SELECT annee, mois,
       first(arrondissement ORDER BY variation_pct DESC, arrondissement) AS arrdt_plus_hausse,
       first(arrondissement ORDER BY variation_pct, arrondissement) AS arrdt_plus_baisse,
       max(variation_pct)::DECIMAL(10, 2) AS variation_max_pct,
       min(variation_pct)::DECIMAL(10, 2) AS variation_min_pct,
       (${mean_change})::DECIMAL(10, 2) AS tendance_moyenne_pct
FROM (${trend_pairs})
WHERE variation_pct IS NOT NULL
GROUP BY annee, mois
