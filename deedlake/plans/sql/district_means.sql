SELECT arrondissement, count(*) AS n_sales, avg(prix_m2) AS mean_prix_m2,
       row_number() OVER (ORDER BY avg(prix_m2) DESC, arrondissement) = 1 AS is_dearest,
       row_number() OVER (ORDER BY avg(prix_m2), arrondissement) = 1 AS is_cheapest
FROM (${paris_sales})
GROUP BY arrondissement
