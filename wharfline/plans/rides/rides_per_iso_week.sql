WITH parsed AS (
    SELECT
        ride_id,
        CASE WHEN length(started_at) = 19
            AND TRY_CAST(started_at AS TIMESTAMP)::VARCHAR = started_at
            THEN TRY_CAST(started_at AS TIMESTAMP) END AS started
    FROM rides
)
SELECT
    date_trunc('week', started)::DATE AS week_start,
    isoyear(started)::INTEGER AS iso_year,
    week(started)::INTEGER AS iso_week,
    count(ride_id) AS ride_count,
    count(DISTINCT started::DATE)::INTEGER AS days_with_rides
FROM parsed
WHERE started IS NOT NULL
GROUP BY ALL
