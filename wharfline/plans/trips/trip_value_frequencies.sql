WITH parsed AS (
    SELECT
        *,
        CASE WHEN length(start_time) = 19
            AND TRY_CAST(start_time AS TIMESTAMP)::VARCHAR = start_time
            THEN TRY_CAST(start_time AS TIMESTAMP) END AS started
    FROM trips
),
texts AS (
    SELECT
        usertype,
        gender,
        birthyear::VARCHAR AS birthyear,
        from_station_name,
        day(started)::VARCHAR AS start_day
    FROM parsed
)
SELECT
    column_name,
    value,
    count(*) AS count,
    row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value)::INTEGER AS rank
FROM texts UNPIVOT (value FOR column_name IN (COLUMNS(*)))
GROUP BY 1, 2
