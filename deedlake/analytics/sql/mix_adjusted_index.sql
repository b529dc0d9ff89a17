WITH sales AS (
    SELECT *,
           CASE WHEN area < 30 THEN 0 WHEN area < 60 THEN 1 WHEN area < 100 THEN 2 ELSE 3 END size
    FROM (${dated_sales})
), bases AS (
    SELECT code_postal, size, count(*) AS weight, median(prix_m2) AS base
    FROM sales WHERE annee = 2021 GROUP BY ALL
), quarters AS (
    SELECT dept, code_postal, size, annee, quarter, median(prix_m2) AS level FROM sales GROUP BY ALL
)
SELECT dept, annee, quarter, count(*) AS n_strata,
       100 * sum(weight * level) / sum(weight * base) AS price_index
FROM quarters JOIN bases USING (code_postal, size)
GROUP BY ALL
