SELECT
    postal_code,
    count(*) AS number_of_cars,
    max(model) AS last_model,
    row_number() OVER (ORDER BY count(*), postal_code NULLS LAST) AS position
FROM vehicles
GROUP BY postal_code
