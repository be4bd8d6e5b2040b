SELECT DISTINCT ON (postal_code) postal_code, make, model, count(*) AS vehicles
FROM vehicles
GROUP BY postal_code, make, model
ORDER BY count(*) DESC, make NULLS LAST, model NULLS LAST
