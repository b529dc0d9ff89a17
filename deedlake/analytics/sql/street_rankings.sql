SELECT code_postal,
       row_number() OVER (PARTITION BY code_postal ORDER BY prix_m2_median DESC, street)::INT
           AS position,
       street, n_sales, prix_m2_median
FROM (
    SELECT code_postal, street, count(*) AS n_sales,
           (round_even(median(prix_m2) * 100, 0) / 100)::DECIMAL(10, 2) AS prix_m2_median
    FROM (${sales})
    WHERE street IS NOT NULL
    GROUP BY 1, 2 HAVING count(*) >= 5
)
QUALIFY position <= 20
