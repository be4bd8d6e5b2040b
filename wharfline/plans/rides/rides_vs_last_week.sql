WITH parsed AS (
    SELECT
        CASE WHEN length(started_at) = 19
            AND TRY_CAST(started_at AS TIMESTAMP)::VARCHAR = started_at
            THEN TRY_CAST(started_at AS TIMESTAMP) END AS started
    FROM rides
),
daily AS (SELECT started::DATE AS started_date, count(*) AS ride_count FROM parsed GROUP BY 1)
SELECT
    daily.started_date,
    isodow(daily.started_date)::INTEGER AS day_of_week,
    daily.ride_count,
    earlier.ride_count AS last_week_ride_count,
    daily.ride_count - earlier.ride_count AS diff_vs_last_week
FROM daily
LEFT JOIN daily AS earlier ON earlier.started_date = daily.started_date - 7
