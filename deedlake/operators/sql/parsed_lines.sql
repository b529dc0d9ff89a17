-- Every source line beside the values read from its text.
WITH texts AS (
    SELECT *,
           [CASE WHEN regexp_full_match(t, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                      AND isfinite(TRY_CAST(t AS DOUBLE)) THEN TRY_CAST(t AS DOUBLE) END
            FOR t IN [replace(trim(raw, ' '), ',', '.')
                      FOR raw IN [valeur_fonciere, surface_reelle_bati, nombre_pieces_principales,
                                  longitude, latitude]]] AS numbers
    FROM mutations
), read AS (
    SELECT * EXCLUDE (numbers),
           numbers[1] AS price,
           numbers[2] AS area,
           CASE WHEN numbers[3] = floor(numbers[3]) THEN TRY_CAST(numbers[3] AS INT) END AS rooms,
           numbers[4] AS lon,
           numbers[5] AS lat,
           nullif(regexp_extract(code_postal, '[0-9]{5}'), '') AS code,
           CASE WHEN regexp_full_match(date_mutation, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                     AND date_mutation NOT LIKE '%/0000'
                THEN try_strptime(date_mutation, '%d/%m/%Y')::DATE END AS sale_date,
           nullif(trim(regexp_replace(strip_accents(lower(adresse_nom_voie)), ' +', ' ', 'g'), ' '),
                  '') AS folded
    FROM texts
)
SELECT * EXCLUDE (folded),
       ${decomposed_street} AS street,
       CASE WHEN area > 0 THEN price / area END AS prix_m2,
       coalesce(abs(lon) <= 180 AND abs(lat) <= 90 AND (lon <> 0 OR lat <> 0), false) AS is_located,
       coalesce(type_local = 'Appartement' AND nature_mutation = 'Vente' AND area BETWEEN 9 AND 500
                AND price > 10000 AND code IS NOT NULL, false) AS is_sale
FROM read
