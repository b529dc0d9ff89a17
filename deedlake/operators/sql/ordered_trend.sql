-- The trend pairs of January 2026 in `zones`, numbered in report order.
SELECT *,
       row_number() OVER (ORDER BY variation_pct DESC NULLS FIRST, arrondissement,
                          later NULLS LAST, earlier NULLS LAST)::INT AS position
FROM (${trend_pairs})
WHERE annee = 2026 AND mois = 1
