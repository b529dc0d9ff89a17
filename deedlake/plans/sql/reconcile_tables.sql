WITH zones AS (FROM zone_snapshots WHERE mois BETWEEN 1 AND 12), totals AS (
    SELECT annee, mois, count(*) AS n, sum(nb_transactions) AS total
    FROM zone_snapshots WHERE ${has_paris_code} GROUP BY ALL
)
SELECT annee, mois, coalesce(n, 0) AS n_zones, coalesce(total, 0)::BIGINT AS zone_sales,
       nb_transactions_total,
       CASE WHEN m.annee IS NULL THEN 'no_market_row'
            WHEN coalesce(nb_transactions_total, 0) <> zone_sales THEN 'counts_differ'
            WHEN m.arrdt_plus_hausse IS DISTINCT FROM t.arrdt_plus_hausse
              OR m.arrdt_plus_baisse IS DISTINCT FROM t.arrdt_plus_baisse
              OR m.variation_max_pct IS DISTINCT FROM t.variation_max_pct
              OR m.variation_min_pct IS DISTINCT FROM t.variation_min_pct
              OR m.tendance_moyenne_pct IS DISTINCT FROM t.tendance_moyenne_pct THEN 'stale_trend'
            ELSE 'ok' END AS status
FROM market_snapshots m
FULL JOIN totals USING (annee, mois)
LEFT JOIN (${trend_columns}) t USING (annee, mois)
