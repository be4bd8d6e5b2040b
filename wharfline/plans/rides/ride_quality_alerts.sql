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
        received_at,
        ride_id IS NOT NULL AS has_id,
        start_lat BETWEEN 40 AND 45 AND NOT isnan(start_lat) AS in_area,
        started < ended AS in_order,
        date_diff('second', started, ended) <= 86400 AS within_day
    FROM parsed
),
deliveries AS (
    SELECT
        received_at::DATE AS delivery_date,
        [
            CASE WHEN NOT bool_and(has_id) THEN 'ride_id_not_null' END,
            CASE WHEN NOT bool_and(in_area) THEN 'start_lat_between' END,
            CASE WHEN NOT bool_and(in_order) THEN 'start_before_end' END,
            CASE WHEN NOT bool_and(within_day) THEN 'same_day_not_in_set' END
        ] AS failed
    FROM judged
    GROUP BY 1
)
SELECT
    delivery_date,
    4 AS evaluated,
    4 - list_count(failed)::INTEGER AS successful,
    list_count(failed)::INTEGER AS unsuccessful,
    100 * successful / evaluated AS success_percent,
    coalesce(list_string_agg(failed), '') AS failed_checks,
    json_object(
        'evaluated', evaluated,
        'successful', successful,
        'unsuccessful', unsuccessful,
        'success_percent', success_percent
    )::VARCHAR AS statistics_json
FROM deliveries
