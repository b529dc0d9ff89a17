SELECT dept, annee, mois, count(*) AS n_sales, count(*) FILTER (delay > 90) AS n_late,
       median(delay::DOUBLE) AS median_delay,
       median(prix_m2) FILTER (delay <= 90) AS median_on_time, median(prix_m2) AS median_final
FROM (SELECT *, created_at::DATE - sale_date AS delay FROM (${dated_sales}))
WHERE delay IS NOT NULL
GROUP BY ALL
