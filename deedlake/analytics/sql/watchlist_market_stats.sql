SELECT market, count(line_id) AS n_sales, count(DISTINCT sales.code_postal) AS n_zones,
       median(prix_m2) AS median_prix_m2, avg(prix_m2) AS mean_prix_m2, median(area) AS median_area
FROM (SELECT DISTINCT * FROM watchlists) members
LEFT JOIN (${sales}) sales ON sales.code_postal = members.code_postal
GROUP BY market
