SELECT * REPLACE (code AS code_postal),
       left(code, 2) AS dept,
       right(code, 2)::INT AS arrondissement
FROM (${parsed_lines})
WHERE is_sale
