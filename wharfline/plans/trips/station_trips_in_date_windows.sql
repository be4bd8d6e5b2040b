WITH parsed AS (
    SELECT
        from_station_name,
        CASE WHEN length(start_time) = 19
            AND TRY_CAST(start_time AS TIMESTAMP)::VARCHAR = start_time
            THEN TRY_CAST(start_time AS TIMESTAMP) END AS started
    FROM trips
)
SELECT
    from_station_name,
    count(*) FILTER (started >= '2019-12-01') AS since_trips,
    count(*) FILTER (started >= '2019-12-01' AND started < '2019-12-16') AS between_trips,
    count(*) FILTER (week(started) > 23) AS after_week_trips
FROM parsed
WHERE started IS NOT NULL
GROUP BY 1
