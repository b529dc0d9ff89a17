WITH inserts AS (
    SELECT record_id
    FROM (${conformed_records}) ANTI JOIN zone_snapshots USING (code_postal, annee, mois)
    QUALIFY row_number() OVER (
        PARTITION BY code_postal, annee, mois ORDER BY produced_at, record_id) = 1
), turns AS (
    SELECT run_id, is_loadable, inserts.record_id IS NOT NULL AS is_insert,
           count(inserts.record_id) OVER (ORDER BY produced_at, records.record_id) AS added
    FROM (${checked_records}) records LEFT JOIN inserts ON records.record_id = inserts.record_id
)
SELECT run_id,
       count(*) FILTER (NOT is_loadable) AS n_rejected,
       count(*) FILTER (is_loadable) AS n_processed,
       count(*) FILTER (is_insert) AS n_inserted,
       count(*) FILTER (is_loadable AND NOT is_insert) AS n_updated,
       (SELECT count(*) FROM zone_snapshots) + max(added) AS table_rows
FROM turns
GROUP BY run_id
