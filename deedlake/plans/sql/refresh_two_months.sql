WITH runs (annee, mois, date_calcul) AS (
    VALUES (2025, 12, TIMESTAMP '2025-12-15 06:00:00'), (2026, 1, TIMESTAMP '2026-01-15 06:00:00')
), known AS (
    SELECT annee, mois, code AS code_postal, right(code, 2)::INT AS arrondissement, area, prix_m2,
           is_sale, code_departement
    FROM runs JOIN (${parsed_lines}) ON created_at IS NULL OR created_at < date_calcul
    QUALIFY code_departement = CASE WHEN bool_or(code_departement = '75') OVER (PARTITION BY annee)
                                    THEN '75' ELSE '92' END
), kept AS (
    FROM known WHERE is_sale AND ${has_paris_code}
), zones AS (
    SELECT code_postal, arrondissement, annee, mois, ${zone_figures} FROM kept GROUP BY ALL
), figures AS (
    (WITH city_sales AS (FROM kept WHERE annee = 2025)
     SELECT 2025 AS annee, * FROM (${market_figures}))
    UNION ALL
    (WITH city_sales AS (FROM kept WHERE annee = 2026)
     SELECT 2026 AS annee, * FROM (${market_figures}))
)
SELECT ${market_columns}
FROM runs JOIN figures USING (annee) LEFT JOIN (${trend_columns}) USING (annee, mois)
