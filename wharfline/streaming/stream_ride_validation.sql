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
)
SELECT
    received_at::DATE AS delivery_date,
    CASE
        WHEN ride_id IS NULL THEN 'null_id'
        WHEN started IS NULL OR ended IS NULL THEN 'bad_time'
        WHEN start_lat NOT BETWEEN 40 AND 45 OR isnan(start_lat) THEN 'bad_latitude'
        WHEN started >= ended THEN 'not_in_order'
        WHEN date_diff('second', started, ended) > 86400 THEN 'over_24_hours'
        ELSE 'accepted'
    END AS verdict,
    count(*) AS row_count
FROM parsed
GROUP BY 1, 2
