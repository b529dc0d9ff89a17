annee, mois, nb_transactions_total, prix_m2_median_paris, prix_m2_moyen_paris,
arrdt_plus_cher, arrdt_moins_cher, arrdt_plus_hausse, arrdt_plus_baisse,
variation_max_pct, variation_min_pct, tendance_moyenne_pct, surface_mediane, date_calcul
