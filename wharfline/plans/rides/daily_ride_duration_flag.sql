WITH parsed AS (
    SELECT
        CASE WHEN length(started_at) = 19
            AND TRY_CAST(started_at AS TIMESTAMP)::VARCHAR = started_at
            THEN TRY_CAST(started_at AS TIMESTAMP) END AS started,
        CASE WHEN length(ended_at) = 19
            AND TRY_CAST(ended_at AS TIMESTAMP)::VARCHAR = ended_at
            THEN TRY_CAST(ended_at AS TIMESTAMP) END AS ended
    FROM rides
)
SELECT
    started::DATE AS date,
    sum(date_diff('second', started, ended))::BIGINT AS total_duration_seconds,
    CASE WHEN total_duration_seconds > 86400 THEN 0 ELSE 1 END AS same_day
FROM parsed
GROUP BY 1
