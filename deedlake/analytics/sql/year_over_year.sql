WITH quarters AS (
    SELECT code_postal, annee, quarter, count(*) AS n_sales,
           (round_even(median(prix_m2) * 100, 0) / 100)::DECIMAL(10, 2) AS prix_m2_median
    FROM (${dated_sales})
    GROUP BY 1, 2, 3
), pairs AS (
    SELECT a.*, coalesce(b.n_sales, 0) AS n_sales_before,
           a.prix_m2_median AS later, b.prix_m2_median AS earlier
    FROM quarters a LEFT JOIN quarters b
      ON a.code_postal = b.code_postal AND a.quarter = b.quarter AND a.annee = b.annee + 1
)
SELECT * EXCLUDE (later, earlier), earlier AS prix_m2_median_before,
       ${percent_change} AS variation_pct
FROM pairs
