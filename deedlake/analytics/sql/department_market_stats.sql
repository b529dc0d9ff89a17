SELECT dept, annee, count(*) AS n_sales, median(prix_m2) AS median_prix_m2,
       avg(prix_m2) AS mean_prix_m2, median(area) AS median_area,
       first(code_postal ORDER BY zone_mean DESC, code_postal) AS code_plus_cher,
       first(code_postal ORDER BY zone_mean, code_postal) AS code_moins_cher
FROM (SELECT *, avg(prix_m2) OVER (PARTITION BY code_postal, annee) AS zone_mean
      FROM (${dated_sales}))
GROUP BY dept, annee
