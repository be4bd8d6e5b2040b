WITH parsed AS (
    SELECT
        CASE WHEN length(start_time) = 19
            AND TRY_CAST(start_time AS TIMESTAMP)::VARCHAR = start_time
            THEN TRY_CAST(start_time AS TIMESTAMP) END AS started
    FROM trips
)
SELECT
    (SELECT count(*) FROM trips) AS trips,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM trips)) AS distinct_rows,
    (SELECT count(*) FROM (SELECT DISTINCT from_station_id FROM trips)) AS stations,
    (SELECT count(*) FROM (SELECT DISTINCT last_day(started) FROM parsed)) AS month_ends,
    (SELECT max(last_day(started)) FROM parsed) AS last_month_end,
    (
        SELECT max(identified)
        FROM (SELECT count(trip_id) AS identified FROM trips GROUP BY from_station_name)
    ) AS busiest_station_trips
