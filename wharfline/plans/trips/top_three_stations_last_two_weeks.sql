WITH parsed AS (
    SELECT
        from_station_name,
        CASE WHEN length(start_time) = 19
            AND TRY_CAST(start_time AS TIMESTAMP)::VARCHAR = start_time
            THEN TRY_CAST(start_time AS TIMESTAMP) END AS started
    FROM trips
),
counts AS (
    SELECT started::DATE AS date, from_station_name, count(*) AS count
    FROM parsed
    WHERE started::DATE > (SELECT max(started)::DATE - 14 FROM parsed)
    GROUP BY 1, 2
)
SELECT
    *,
    row_number() OVER (
        PARTITION BY date ORDER BY count DESC, from_station_name NULLS LAST
    )::INTEGER AS rank
FROM counts
QUALIFY rank <= 3
