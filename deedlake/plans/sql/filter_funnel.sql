WITH step0 AS (SELECT * REPLACE (code AS code_postal) FROM (${parsed_lines})),
step1 AS (FROM step0 WHERE code_departement = (${analysed_department})),
step2 AS (FROM step1 WHERE type_local = 'Appartement'),
step3 AS (FROM step2 WHERE nature_mutation = 'Vente'),
step4 AS (FROM step3 WHERE area BETWEEN 9 AND 500),
step5 AS (FROM step4 WHERE price > 10000),
step6 AS (FROM step5 WHERE ${has_paris_code}),
counts AS (
    SELECT 0 AS step_no, 'input' AS step, count(*) AS rows_left FROM step0
    UNION ALL SELECT 1, 'department', count(*) FROM step1
    UNION ALL SELECT 2, 'type', count(*) FROM step2
    UNION ALL SELECT 3, 'nature', count(*) FROM step3
    UNION ALL SELECT 4, 'area', count(*) FROM step4
    UNION ALL SELECT 5, 'price', count(*) FROM step5
    UNION ALL SELECT 6, 'postal_code', count(*) FROM step6
)
SELECT *, coalesce(lag(rows_left) OVER (ORDER BY step_no) - rows_left, 0) AS rows_dropped
FROM counts
