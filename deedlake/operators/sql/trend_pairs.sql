-- The Paris trend pairs of every period of `zones`.
SELECT *, ${percent_change} AS variation_pct
FROM (
    SELECT a.annee, a.mois, a.arrondissement, a.prix_m2_median AS later, b.prix_m2_median AS earlier
    FROM (FROM zones WHERE ${has_paris_code}) a
    JOIN (FROM zones WHERE ${has_paris_code} AND mois BETWEEN 1 AND 12) b
      ON a.arrondissement = b.arrondissement AND a.annee * 12 + a.mois = b.annee * 12 + b.mois + 1
)
