SELECT model_year, count(*) AS count
FROM vehicles
GROUP BY model_year
