WITH sales AS (
    SELECT line_id, sale_date, lon, lat, prix_m2 FROM (${dated_sales}) WHERE is_located
), pairs AS (
    SELECT a.line_id, b.line_id AS other_id, b.sale_date, b.prix_m2,
           round(2 * 6371000 * asin(sqrt(least(1,
               pow(sin(radians(a.lat - b.lat) / 2), 2)
               + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(a.lon - b.lon) / 2), 2)
           ))))::INT AS metres
    FROM sales a JOIN sales b
      ON b.lat BETWEEN a.lat - 0.002 AND a.lat + 0.002
     AND a.sale_date - b.sale_date BETWEEN 1 AND 365
), nearest AS (
    SELECT *,
           row_number() OVER (PARTITION BY line_id ORDER BY metres, sale_date DESC, other_id) AS nth
    FROM pairs WHERE metres <= 200 QUALIFY nth <= 5
)
SELECT line_id, count(nth)::INT AS n_comparables, arg_min(other_id, nth) AS nearest_line_id,
       max(metres) AS farthest_m, median(nearest.prix_m2) AS median_prix_m2
FROM sales LEFT JOIN nearest USING (line_id)
GROUP BY line_id
