-- Each zone record once, with whether it can be loaded.
SELECT *, code_postal IS NOT NULL AND NOT is_oversized AS is_loadable
FROM (
    SELECT DISTINCT *,
           len([x FOR x IN [prix_m2_moyen, prix_m2_median, prix_m2_min, prix_m2_max,
                            surface_moyenne]
                IF NOT isnan(x) AND abs(x * 100) >= 9999999999.5]) > 0 AS is_oversized
    FROM zone_batches
)
