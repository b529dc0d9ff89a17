SELECT code_postal, count(*) AS n_sales,
       median(prix_m2) FILTER (rooms = 1) AS rooms_1,
       median(prix_m2) FILTER (rooms = 2) AS rooms_2,
       median(prix_m2) FILTER (rooms = 3) AS rooms_3,
       median(prix_m2) FILTER (rooms = 4) AS rooms_4,
       median(prix_m2) FILTER (rooms >= 5) AS rooms_5_plus
FROM (${sales})
WHERE rooms >= 1
GROUP BY code_postal
