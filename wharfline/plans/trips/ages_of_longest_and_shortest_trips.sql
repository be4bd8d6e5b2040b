WITH parsed AS (
    SELECT
        trip_id,
        birthyear,
        CASE WHEN length(start_time) = 19
            AND TRY_CAST(start_time AS TIMESTAMP)::VARCHAR = start_time
            THEN TRY_CAST(start_time AS TIMESTAMP) END AS started,
        CASE WHEN regexp_full_match(replace(tripduration, ',', ''), '-?\d+(\.\d+)?')
            THEN TRY_CAST(replace(tripduration, ',', '') AS DOUBLE) END AS duration
    FROM trips
)
SELECT
    list,
    row_number() OVER (
        PARTITION BY list
        ORDER BY direction * duration, trip_id NULLS LAST, year(started) - birthyear
    )::INTEGER AS rank,
    trip_id,
    (year(started) - birthyear)::INTEGER AS age,
    duration AS trip_duration
FROM (
    SELECT 'longest' AS list, -1 AS direction, * FROM parsed
    UNION ALL
    SELECT 'shortest', 1, * FROM parsed
)
WHERE started IS NOT NULL AND birthyear IS NOT NULL AND duration IS NOT NULL
QUALIFY rank <= 10
