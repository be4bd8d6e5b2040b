WITH parsed AS (
    SELECT
        trip_id,
        CASE WHEN length(start_time) = 19
            AND TRY_CAST(start_time AS TIMESTAMP)::VARCHAR = start_time
            THEN TRY_CAST(start_time AS TIMESTAMP) END AS started
    FROM trips
)
SELECT started::DATE AS date, count(trip_id) AS total_trips
FROM parsed
GROUP BY 1
