WITH medians AS (
    SELECT code_postal, first(prix_m2_median ORDER BY annee DESC, mois DESC) AS ref_median
    FROM zone_snapshots WHERE prix_m2_median > 0 GROUP BY code_postal
)
SELECT line_id, code_postal, prix_m2, ref_median,
       CASE WHEN prix_m2 > ref_median THEN 'high' ELSE 'low' END AS side
FROM (${sales}) JOIN medians USING (code_postal)
WHERE prix_m2 NOT BETWEEN ref_median::DOUBLE / 2 AND ref_median::DOUBLE * 2
