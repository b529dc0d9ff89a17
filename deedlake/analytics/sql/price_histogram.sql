SELECT *, n_sales / sum(n_sales) OVER (PARTITION BY dept, annee) AS share,
       sum(n_sales) OVER (PARTITION BY dept, annee ORDER BY band_start)
           / sum(n_sales) OVER (PARTITION BY dept, annee) AS cumulative_share
FROM (SELECT dept, annee, floor(prix_m2 / 500)::BIGINT * 500 AS band_start, count(*) AS n_sales
      FROM (${dated_sales}) GROUP BY ALL)
