SELECT city, count(*) AS vehicles
FROM vehicles
GROUP BY city
