WITH entries AS (${catalog_resources}), best AS (
    SELECT * FROM entries WHERE is_candidate
    QUALIFY row_number() OVER (
        PARTITION BY dataset ORDER BY title_year = 2026 DESC, title_year DESC, pos DESC) = 1
)
SELECT dataset,
       CASE WHEN url IS NOT NULL THEN 'ok'
            WHEN dataset IN (SELECT dataset FROM entries) THEN 'no_candidate'
            ELSE 'no_resources' END AS status,
       url, title_year
FROM catalogs LEFT JOIN best USING (dataset)
