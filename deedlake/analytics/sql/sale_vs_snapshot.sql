SELECT line_id, s.code_postal, prix_m2, z.annee AS ref_annee, z.mois AS ref_mois,
       z.prix_m2_median AS ref_median, prix_m2 / z.prix_m2_median AS ratio
FROM (${dated_sales}) s
LEFT JOIN zone_snapshots z
  ON s.code_postal = z.code_postal AND z.prix_m2_median > 0
 AND (z.annee, z.mois) < (s.annee, s.mois)
QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY z.annee DESC, z.mois DESC) = 1
