SELECT CASE WHEN code_postal IS NOT NULL THEN 'zone'
            WHEN dept IS NOT NULL THEN 'dept' ELSE 'country' END AS level,
       coalesce(code_postal, dept, '') AS place, coalesce(sales.annee, 0) AS annee,
       count(*) AS n_sales, sum(price) AS total_price, quantile_cont(prix_m2, 0.25) AS q1,
       median(prix_m2) AS median, quantile_cont(prix_m2, 0.75) AS q3
FROM (${dated_sales}) sales
GROUP BY ROLLUP (dept, code_postal), ROLLUP (sales.annee)
HAVING count(*) > 0
