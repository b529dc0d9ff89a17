WITH sales AS (SELECT *, count(*) OVER (PARTITION BY code_postal) AS in_code FROM (${sales}))
SELECT code_postal, code_departement, count(*) AS n_sales, count(*) / in_code AS share
FROM sales
WHERE code_departement IS NULL OR NOT list_contains(
    CASE WHEN dept = '20' THEN ['2A', '2B']
         WHEN dept >= '97' THEN [left(code_postal, 3)] ELSE [dept] END, code_departement)
GROUP BY code_postal, code_departement, in_code
