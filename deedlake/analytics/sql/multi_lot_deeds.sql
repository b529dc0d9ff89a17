WITH lots AS (
    SELECT * EXCLUDE (line_id, created_at), min(line_id) AS line_id
    FROM (${parsed_lines})
    WHERE nature_mutation = 'Vente' AND price > 10000 AND sale_date IS NOT NULL
      AND code IS NOT NULL AND street IS NOT NULL AND adresse_numero IS NOT NULL
    GROUP BY ALL
)
SELECT min(line_id) AS first_line_id, code AS code_postal, sale_date, price, count(*) AS n_lines,
       count(*) FILTER (type_local = 'Appartement' AND area > 0) AS n_flats,
       sum(area) FILTER (type_local = 'Appartement' AND area > 0) AS flat_area,
       price / flat_area AS prix_m2
FROM lots
GROUP BY code, street, adresse_numero, sale_date, price
HAVING n_flats > 0
