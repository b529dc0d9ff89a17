-- The six zone figures, as aggregates over sales.
(round_even(avg(prix_m2) * 100, 0) / 100)::DECIMAL(10, 2) AS prix_m2_moyen,
(round_even(median(prix_m2) * 100, 0) / 100)::DECIMAL(10, 2) AS prix_m2_median,
(round_even(min(prix_m2) * 100, 0) / 100)::DECIMAL(10, 2) AS prix_m2_min,
(round_even(max(prix_m2) * 100, 0) / 100)::DECIMAL(10, 2) AS prix_m2_max,
count(*) AS nb_transactions,
(round_even(avg(area) * 100, 0) / 100)::DECIMAL(10, 2) AS surface_moyenne
