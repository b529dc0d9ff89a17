SELECT *,
       year(sale_date)::INT AS annee,
       quarter(sale_date)::INT AS quarter,
       month(sale_date)::INT AS mois
FROM (${sales})
WHERE sale_date IS NOT NULL
