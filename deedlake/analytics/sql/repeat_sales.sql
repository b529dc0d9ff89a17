WITH kept AS (
    FROM (${dated_sales})
    WHERE street IS NOT NULL AND adresse_numero IS NOT NULL
    QUALIFY line_id = min(line_id) OVER (
        PARTITION BY code_postal, street, adresse_numero, area, sale_date)
)
SELECT line_id, lag(line_id) OVER dwelling AS previous_line_id, code_postal, sale_date,
       (sale_date - lag(sale_date) OVER dwelling)::INT AS days_held,
       price / lag(price) OVER dwelling AS price_ratio
FROM kept
WINDOW dwelling AS (PARTITION BY code_postal, street, adresse_numero, area ORDER BY sale_date)
QUALIFY previous_line_id IS NOT NULL
