WITH parsed AS (
    SELECT
        *,
        CASE WHEN length(started_at) = 19
            AND TRY_CAST(started_at AS TIMESTAMP)::VARCHAR = started_at
            THEN TRY_CAST(started_at AS TIMESTAMP) END AS started,
        CASE WHEN length(ended_at) = 19
            AND TRY_CAST(ended_at AS TIMESTAMP)::VARCHAR = ended_at
            THEN TRY_CAST(ended_at AS TIMESTAMP) END AS ended
    FROM rides
),
judged AS (
    SELECT
        ride_id IS NOT NULL AS has_id,
        start_lat BETWEEN 40 AND 45 AND NOT isnan(start_lat) AS in_area,
        started < ended AS in_order,
        date_diff('second', started, ended) <= 86400 AS within_day
    FROM parsed
),
counts (expectation, evaluated, unexpected) AS (
    SELECT 'ride_id_not_null', count(has_id), count(*) FILTER (NOT has_id) FROM judged
    UNION ALL
    SELECT 'start_lat_between', count(in_area), count(*) FILTER (NOT in_area) FROM judged
    UNION ALL
    SELECT 'start_before_end', count(in_order), count(*) FILTER (NOT in_order) FROM judged
    UNION ALL
    SELECT 'same_day_not_in_set', count(within_day), count(*) FILTER (NOT within_day) FROM judged
)
SELECT *, 100 * unexpected / nullif(evaluated, 0) AS unexpected_percent, unexpected = 0 AS success
FROM counts
