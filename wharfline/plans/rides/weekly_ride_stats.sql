WITH parsed AS (
    SELECT
        CASE WHEN length(started_at) = 19
            AND TRY_CAST(started_at AS TIMESTAMP)::VARCHAR = started_at
            THEN TRY_CAST(started_at AS TIMESTAMP) END AS started
    FROM rides
)
SELECT avg(total) AS average_rides, max(total) AS max_rides, min(total) AS min_rides
FROM (SELECT count(*) AS total FROM parsed WHERE started IS NOT NULL GROUP BY week(started))
