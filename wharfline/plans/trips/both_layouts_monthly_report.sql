WITH older AS (
    SELECT
        from_station_name AS station,
        CASE WHEN length(start_time) = 19
            AND TRY_CAST(start_time AS TIMESTAMP)::VARCHAR = start_time
            THEN TRY_CAST(start_time AS TIMESTAMP) END AS started,
        CASE WHEN regexp_full_match(replace(tripduration, ',', ''), '-?\d+(\.\d+)?')
            THEN TRY_CAST(replace(tripduration, ',', '') AS DOUBLE) END AS duration
    FROM trips
),
newer AS (
    SELECT
        start_station_name AS station,
        CASE WHEN length(started_at) = 19
            AND TRY_CAST(started_at AS TIMESTAMP)::VARCHAR = started_at
            THEN TRY_CAST(started_at AS TIMESTAMP) END AS started,
        CASE WHEN length(ended_at) = 19
            AND TRY_CAST(ended_at AS TIMESTAMP)::VARCHAR = ended_at
            THEN TRY_CAST(ended_at AS TIMESTAMP) END AS ended
    FROM rides
),
both_layouts AS (
    SELECT date_trunc('month', started)::DATE AS month_start, station, duration FROM older
    UNION ALL
    SELECT date_trunc('month', started)::DATE, station, date_diff('second', started, ended)
    FROM newer
),
busiest AS (
    SELECT month_start, station AS top_station, count(*) AS top_station_journeys
    FROM both_layouts
    WHERE station IS NOT NULL
    GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY month_start ORDER BY count(*) DESC, station) = 1
)
SELECT
    month_start, count(*) AS journeys, avg(duration) AS avg_duration, top_station,
    top_station_journeys
FROM both_layouts
LEFT JOIN busiest USING (month_start)
WHERE month_start IS NOT NULL
GROUP BY ALL
