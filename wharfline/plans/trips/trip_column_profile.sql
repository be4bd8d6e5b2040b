WITH numbers AS (
    SELECT
        trip_id::DOUBLE AS trip_id,
        from_station_id::DOUBLE AS from_station_id,
        to_station_id::DOUBLE AS to_station_id,
        birthyear::DOUBLE AS birthyear,
        CASE WHEN regexp_full_match(replace(tripduration, ',', ''), '-?\d+(\.\d+)?')
            THEN TRY_CAST(replace(tripduration, ',', '') AS DOUBLE) END AS tripduration
    FROM trips
),
texts AS (
    SELECT start_time, end_time, from_station_name, to_station_name, usertype, gender FROM trips
),
cells AS (
    SELECT * FROM numbers UNPIVOT (number FOR column_name IN (COLUMNS(*)))
    UNION ALL BY NAME
    SELECT * FROM texts UNPIVOT (text FOR column_name IN (COLUMNS(*)))
)
SELECT
    column_name,
    count(number) + count(text) AS count,
    avg(number) AS mean,
    stddev_samp(number) AS stddev,
    min(number) AS min_number,
    max(number) AS max_number,
    min(text) AS min_text,
    max(text) AS max_text
FROM (DESCRIBE trips)
LEFT JOIN cells USING (column_name)
GROUP BY 1
