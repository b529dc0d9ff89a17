SELECT date_trunc('week', created_at)::DATE AS week_start, code_departement, count(*) AS n_lines,
       count(*) FILTER (is_sale) AS n_sales, avg(prix_m2) FILTER (is_sale) AS mean_prix_m2
FROM (${parsed_lines})
WHERE created_at IS NOT NULL AND code_departement IS NOT NULL
GROUP BY ALL
