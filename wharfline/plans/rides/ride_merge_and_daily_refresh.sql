WITH parsed AS (
    SELECT
        ride_id,
        received_at,
        CASE WHEN length(started_at) = 19
            AND TRY_CAST(started_at AS TIMESTAMP)::VARCHAR = started_at
            THEN TRY_CAST(started_at AS TIMESTAMP) END AS started,
        CASE WHEN length(ended_at) = 19
            AND TRY_CAST(ended_at AS TIMESTAMP)::VARCHAR = ended_at
            THEN TRY_CAST(ended_at AS TIMESTAMP) END AS ended
    FROM rides
),
kept AS (
    SELECT DISTINCT ON (ride_id) *
    FROM parsed
    WHERE ride_id IS NOT NULL
    ORDER BY received_at DESC, started DESC NULLS LAST, ended DESC NULLS LAST
)
SELECT
    started::DATE AS started_date,
    count(*) AS ride_count,
    sum(date_diff('second', started, ended))::BIGINT AS total_duration_seconds
FROM kept
GROUP BY 1
