WITH lines AS (${parsed_lines}), donors AS (FROM lines WHERE is_located),
a AS (SELECT code, street, adresse_numero, median(lon) AS x, median(lat) AS y
      FROM donors GROUP BY ALL),
s AS (SELECT code, street, median(lon) AS x, median(lat) AS y FROM donors GROUP BY ALL),
c AS (SELECT code, median(lon) AS x, median(lat) AS y FROM donors GROUP BY ALL)
SELECT line_id,
       CASE WHEN a.x IS NOT NULL THEN 'address' WHEN s.x IS NOT NULL THEN 'street'
            WHEN c.x IS NOT NULL THEN 'postal_code' ELSE 'none' END AS filled_from,
       coalesce(a.x, s.x, c.x) AS longitude, coalesce(a.y, s.y, c.y) AS latitude
FROM lines
LEFT JOIN a USING (code, street, adresse_numero)
LEFT JOIN s USING (code, street)
LEFT JOIN c USING (code)
WHERE NOT is_located
