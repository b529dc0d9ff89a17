WITH sales AS (${dated_sales}), usual AS (
    SELECT code_postal, annee,
           quantile_cont(prix_m2, 0.25) AS q1, quantile_cont(prix_m2, 0.75) AS q3
    FROM sales GROUP BY ALL HAVING count(*) >= 10
)
SELECT line_id, code_postal, annee, prix_m2, q1, q3,
       CASE WHEN prix_m2 < q1 THEN 'low' ELSE 'high' END AS side
FROM sales JOIN usual USING (code_postal, annee)
WHERE prix_m2 NOT BETWEEN q1 - 3 * (q3 - q1) AND q3 + 3 * (q3 - q1)
