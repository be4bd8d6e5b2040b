WITH parsed AS (
    SELECT
        from_station_name,
        CASE WHEN length(start_time) = 19
            AND TRY_CAST(start_time AS TIMESTAMP)::VARCHAR = start_time
            THEN TRY_CAST(start_time AS TIMESTAMP) END AS started
    FROM trips
)
SELECT month(started)::INTEGER AS month, from_station_name, count(*) AS count
FROM parsed
GROUP BY 1, 2
QUALIFY row_number() OVER (
    PARTITION BY month ORDER BY count(*) DESC, from_station_name NULLS LAST
) = 1
