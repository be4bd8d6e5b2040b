WITH parsed AS (
    SELECT
        start_station_id,
        CASE WHEN length(started_at) = 19
            AND TRY_CAST(started_at AS TIMESTAMP)::VARCHAR = started_at
            THEN TRY_CAST(started_at AS TIMESTAMP) END AS started
    FROM rides
),
daily AS (
    SELECT start_station_id, started::DATE AS started_date, count(*) AS ride_count
    FROM parsed
    WHERE start_station_id IS NOT NULL AND started IS NOT NULL
    GROUP BY 1, 2
)
SELECT
    daily.*,
    earlier.ride_count AS last_week_ride_count,
    daily.ride_count - earlier.ride_count AS diff_vs_last_week,
    dense_rank() OVER (
        PARTITION BY daily.started_date ORDER BY daily.ride_count DESC
    )::INTEGER AS day_rank
FROM daily
LEFT JOIN daily AS earlier
    ON earlier.start_station_id = daily.start_station_id
    AND earlier.started_date = daily.started_date - 7
