WITH parsed AS (
    SELECT
        CASE WHEN regexp_full_match(replace(tripduration, ',', ''), '-?\d+(\.\d+)?')
            THEN TRY_CAST(replace(tripduration, ',', '') AS DOUBLE) END AS duration
    FROM trips
)
SELECT row_number() OVER (ORDER BY duration)::INTEGER AS rank, duration AS trip_duration
FROM (SELECT DISTINCT duration FROM parsed WHERE duration IS NOT NULL)
QUALIFY rank <= 10
