WITH parsed AS (
    SELECT
        ride_id,
        start_station_id,
        CASE WHEN length(started_at) = 19
            AND TRY_CAST(started_at AS TIMESTAMP)::VARCHAR = started_at
            THEN TRY_CAST(started_at AS TIMESTAMP) END AS started,
        CASE WHEN length(ended_at) = 19
            AND TRY_CAST(ended_at AS TIMESTAMP)::VARCHAR = ended_at
            THEN TRY_CAST(ended_at AS TIMESTAMP) END AS ended
    FROM rides
),
spans AS (SELECT *, (ended::DATE - started::DATE)::INTEGER AS days_spanned FROM parsed)
SELECT ride_id, start_station_id, started AS started_at, ended AS ended_at, days_spanned
FROM spans
WHERE days_spanned = (SELECT max(days_spanned) FROM spans)
