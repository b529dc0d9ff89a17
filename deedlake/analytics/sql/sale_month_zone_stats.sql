WITH months AS (
    SELECT code_postal, annee, mois, ${zone_figures} FROM (${dated_sales}) GROUP BY 1, 2, 3
), pairs AS (
    SELECT a.*, a.prix_m2_median AS later, b.prix_m2_median AS earlier
    FROM months a LEFT JOIN months b
      ON a.code_postal = b.code_postal AND a.annee * 12 + a.mois = b.annee * 12 + b.mois + 1
)
SELECT * EXCLUDE (later, earlier), ${percent_change} AS variation_pct FROM pairs
