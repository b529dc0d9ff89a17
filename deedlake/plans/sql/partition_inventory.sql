SELECT substring(file_path, 11, 4)::INT AS annee,
       substring(split_part(file_path, '/', 3), 6) AS dept,
       count(*) AS n_files,
       count(*) FILTER (content = '') AS n_empty,
       sum(strlen(content))::BIGINT AS n_bytes,
       max(strlen(content)) AS max_bytes
FROM raw_files
WHERE regexp_full_match(file_path, 'raw/annee=[0-9]{4}/dept=[^/]+/[^/]+\.csv')
GROUP BY ALL
