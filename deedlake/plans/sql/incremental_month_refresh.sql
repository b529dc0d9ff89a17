SELECT code_postal, annee, mois, ${zone_figures},
       CASE count(*) FILTER (created_at >= TIMESTAMP '2026-01-01')
            WHEN 0 THEN 'kept' WHEN count(*) THEN 'inserted' ELSE 'updated' END AS outcome
FROM (${dated_sales})
GROUP BY code_postal, annee, mois
