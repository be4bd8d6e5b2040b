WITH parsed AS (
    SELECT
        CASE WHEN length(start_time) = 19
            AND TRY_CAST(start_time AS TIMESTAMP)::VARCHAR = start_time
            THEN TRY_CAST(start_time AS TIMESTAMP) END AS started,
        CASE WHEN regexp_full_match(replace(tripduration, ',', ''), '-?\d+(\.\d+)?')
            THEN TRY_CAST(replace(tripduration, ',', '') AS DECIMAL(38, 9)) END AS duration
    FROM trips
)
SELECT
    started::DATE AS date,
    sign(sum(duration)) * floor((20 * abs(sum(duration)) + count(duration))
        / (2 * count(duration))) / 10 AS avg_trip_duration
FROM parsed
GROUP BY 1
