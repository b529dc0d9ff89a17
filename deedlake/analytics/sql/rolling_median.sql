WITH sales AS (${dated_sales})
SELECT m.code_postal, m.annee, m.mois, count(*) AS n_sales, median(prix_m2) AS median_prix_m2
FROM (SELECT DISTINCT code_postal, annee, mois FROM sales) m
JOIN sales s ON s.code_postal = m.code_postal
            AND (m.annee - s.annee) * 12 + m.mois - s.mois BETWEEN 0 AND 11
GROUP BY 1, 2, 3
