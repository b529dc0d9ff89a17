WITH stored AS (
    SELECT code_postal, annee * 12 + mois - 1 AS m, prix_m2_median
    FROM zone_snapshots
    WHERE mois BETWEEN 1 AND 12 AND annee BETWEEN 2000 AND 2099
), calendar AS (
    SELECT code_postal, unnest(generate_series(min(m), max(m))) AS m FROM stored GROUP BY 1
)
SELECT c.code_postal, (c.m // 12)::INT AS annee, (c.m % 12 + 1)::INT AS mois,
       EXISTS (FROM stored s WHERE s.code_postal = c.code_postal AND s.m = c.m) AS is_stored,
       known.prix_m2_median, (c.m - known.m)::INT AS months_stale
FROM calendar c
ASOF LEFT JOIN (FROM stored WHERE prix_m2_median IS NOT NULL) known
  ON c.code_postal = known.code_postal AND c.m >= known.m
