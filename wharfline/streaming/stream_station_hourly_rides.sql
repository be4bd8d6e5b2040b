WITH parsed AS (
    SELECT
        *,
        CASE WHEN length(started_at) = 19
            AND TRY_CAST(started_at AS TIMESTAMP)::VARCHAR = started_at
            THEN TRY_CAST(started_at AS TIMESTAMP) END AS started
    FROM rides
)
SELECT
    start_station_id,
    date_trunc('hour', started) AS hour_start,
    count(DISTINCT ride_id) FILTER (received_at <= started + INTERVAL 24 HOUR) AS rides,
    count(*) FILTER (received_at > started + INTERVAL 24 HOUR) AS late_rows
FROM parsed
WHERE started IS NOT NULL AND ride_id IS NOT NULL AND start_station_id IS NOT NULL
GROUP BY 1, 2
