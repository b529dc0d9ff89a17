WITH zones AS (FROM zone_snapshots)
SELECT position, '2026-01 vs 2025-12' AS period_label, arrondissement,
       later AS prix_m2_median_courant, earlier AS prix_m2_median_precedent, variation_pct,
       printf('%13d | %10.2f | %10.2f | %10.2f', arrondissement, coalesce(earlier, 0)::DOUBLE,
              coalesce(later, 0)::DOUBLE, coalesce(variation_pct, 0)::DOUBLE) AS line
FROM (${ordered_trend})
