WITH sales AS (${sales})
SELECT code_postal, ${zone_figures},
       median(prix_m2) / (SELECT median(prix_m2) FROM sales) AS ratio_to_nation
FROM sales
GROUP BY code_postal
