WITH ranked AS (
    SELECT left(code_postal, 2) AS dept, annee, mois,
           row_number() OVER (PARTITION BY left(code_postal, 2), annee, mois
                              ORDER BY prix_m2_median DESC NULLS FIRST, code_postal)::INT
               AS position,
           code_postal, prix_m2_median, nb_transactions
    FROM zone_snapshots
    WHERE mois BETWEEN 1 AND 12
)
SELECT a.*, b.position AS previous_position
FROM ranked a LEFT JOIN ranked b
  ON a.code_postal = b.code_postal AND a.annee * 12 + a.mois = b.annee * 12 + b.mois + 1
WHERE a.position <= 20
