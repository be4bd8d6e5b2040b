WITH parsed AS (
    SELECT
        ride_id,
        CASE WHEN length(started_at) = 19
            AND TRY_CAST(started_at AS TIMESTAMP)::VARCHAR = started_at
            THEN TRY_CAST(started_at AS TIMESTAMP) END AS started,
        CASE WHEN length(ended_at) = 19
            AND TRY_CAST(ended_at AS TIMESTAMP)::VARCHAR = ended_at
            THEN TRY_CAST(ended_at AS TIMESTAMP) END AS ended
    FROM rides
),
timed AS (SELECT *, date_diff('second', started, ended) AS duration FROM parsed)
SELECT
    ride_id,
    started AS started_at,
    ended AS ended_at,
    duration AS duration_seconds,
    duration / 3600 AS duration_hours,
    (ended::DATE - started::DATE)::INTEGER AS days_spanned
FROM timed
WHERE duration > 86400
