WITH months AS (
    SELECT unnest(range(DATE '2021-01-01', DATE '2026-01-01', INTERVAL 1 MONTH)) AS first_day
)
SELECT code_postal, arrondissement, year(first_day)::INT AS annee, month(first_day)::INT AS mois,
       ${zone_figures}
FROM (${paris_sales})
JOIN months ON year(sale_date) = year(first_day) AND created_at < first_day + INTERVAL 1 MONTH
GROUP BY code_postal, arrondissement, first_day
