WITH branded AS (
    SELECT
        report_date,
        serial_number,
        model,
        capacity_bytes,
        CASE WHEN contains(model, ' ') THEN split_part(model, ' ', 1) ELSE 'unknown' END AS brand
    FROM drive_stats
)
SELECT
    *,
    dense_rank() OVER (
        PARTITION BY brand ORDER BY capacity_bytes DESC NULLS LAST
    )::INTEGER AS brand_wise_ranking
FROM branded
