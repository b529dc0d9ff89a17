WITH city_sales AS (${paris_sales})
SELECT 2026 AS annee, 1 AS mois, * FROM (${market_figures})
