WITH cells AS (
    SELECT line_id, unnest([
        {'name': 'date_mutation', 'text': date_mutation, 'unread': sale_date IS NULL},
        ('nature_mutation', nature_mutation, false),
        ('valeur_fonciere', valeur_fonciere, price IS NULL),
        ('adresse_numero', adresse_numero, false),
        ('adresse_nom_voie', adresse_nom_voie, false),
        ('code_postal', code_postal, code IS NULL),
        ('nom_commune', nom_commune, false),
        ('code_departement', code_departement, false),
        ('code_commune', code_commune, false),
        ('type_local', type_local, false),
        ('surface_reelle_bati', surface_reelle_bati, area IS NULL),
        ('nombre_pieces_principales', nombre_pieces_principales, rooms IS NULL),
        ('longitude', longitude, lon IS NULL),
        ('latitude', latitude, lat IS NULL)
    ], recursive := true)
    -- The outer join keeps the column names when there are no lines.
    FROM (SELECT 1) LEFT JOIN (${parsed_lines}) ON true
)
SELECT name AS column_name,
       count(line_id) - count(text) AS n_null,
       count(DISTINCT text) AS n_distinct,
       max(length(text))::INT AS max_length,
       count(text) FILTER (unread) AS n_unreadable
FROM cells
GROUP BY name
