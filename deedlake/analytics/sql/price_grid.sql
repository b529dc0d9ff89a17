SELECT cell_size, floor(round_even(lon * 1e6, 0) / cell_size)::INT AS cell_x,
       floor(round_even(lat * 1e6, 0) / cell_size)::INT AS cell_y,
       count(*) AS n_sales, median(prix_m2) AS median_prix_m2
FROM (SELECT *, unnest([2000, 20000, 200000]) AS cell_size FROM (${sales}) WHERE is_located)
GROUP BY ALL
