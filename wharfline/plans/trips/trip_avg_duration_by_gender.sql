WITH parsed AS (
    SELECT
        gender,
        CASE WHEN regexp_full_match(replace(tripduration, ',', ''), '-?\d+(\.\d+)?')
            THEN TRY_CAST(replace(tripduration, ',', '') AS DECIMAL(38, 9)) END AS duration
    FROM trips
)
SELECT
    gender,
    sign(sum(duration)) * floor((20 * abs(sum(duration)) + count(duration))
        / (2 * count(duration))) / 10 AS average
FROM parsed
GROUP BY 1
