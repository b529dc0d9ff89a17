WITH listed AS (
    SELECT dataset,
           json_extract(CASE WHEN json_valid(payload) THEN payload END, '$.resources[*]') AS entries
    FROM catalogs
), entries AS (
    SELECT dataset, unnest(range(len(entries)))::INT AS pos, unnest(entries) AS entry FROM listed
), texts AS (
    SELECT dataset, pos,
           coalesce(json_extract_string(entry, '$.title'), '') AS title,
           coalesce(json_extract_string(entry, '$.url'), '') AS url,
           regexp_replace(title, '[^0-9]', '', 'g') AS digits
    FROM entries
)
SELECT dataset, pos, title, url,
       CASE WHEN length(digits) >= 4 THEN right(digits, 4)::INT ELSE 0 END AS title_year,
       url <> '' AND title_year >= 2000 AS is_candidate
FROM texts
