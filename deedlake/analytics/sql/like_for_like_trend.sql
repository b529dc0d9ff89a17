WITH months AS (FROM zone_snapshots WHERE mois BETWEEN 1 AND 12), pairs AS (
    SELECT a.*, a.prix_m2_median AS later, b.prix_m2_median AS earlier
    FROM months a JOIN months b
      ON a.code_postal = b.code_postal AND a.annee * 12 + a.mois = b.annee * 12 + b.mois + 1
)
SELECT code_postal, arrondissement, annee, mois,
       later AS prix_m2_median_courant, earlier AS prix_m2_median_precedent,
       ${percent_change} AS variation_pct
FROM pairs
