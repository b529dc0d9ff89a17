-- The six market figures of the rows of `city_sales`.
SELECT count(*) AS nb_transactions_total,
       (round_even(median(prix_m2) * 100, 0) / 100)::DECIMAL(10, 2) AS prix_m2_median_paris,
       (round_even(avg(prix_m2) * 100, 0) / 100)::DECIMAL(10, 2) AS prix_m2_moyen_paris,
       (SELECT arrondissement FROM city_sales GROUP BY 1 ORDER BY avg(prix_m2) DESC, 1 LIMIT 1)
           AS arrdt_plus_cher,
       (SELECT arrondissement FROM city_sales GROUP BY 1 ORDER BY avg(prix_m2), 1 LIMIT 1)
           AS arrdt_moins_cher,
       (round_even(median(area) * 100, 0) / 100)::DECIMAL(10, 2) AS surface_mediane
FROM city_sales
