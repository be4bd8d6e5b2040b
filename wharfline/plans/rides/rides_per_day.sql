WITH parsed AS (
    SELECT
        CASE WHEN length(started_at) = 19
            AND TRY_CAST(started_at AS TIMESTAMP)::VARCHAR = started_at
            THEN TRY_CAST(started_at AS TIMESTAMP) END AS started
    FROM rides
)
SELECT started::DATE AS started_date, count(*) AS count
FROM parsed
GROUP BY 1
