WITH branded AS (
    SELECT
        capacity_bytes,
        CASE WHEN contains(model, ' ') THEN split_part(model, ' ', 1) ELSE 'unknown' END AS brand
    FROM drive_stats
),
ranked AS (
    SELECT
        brand,
        dense_rank() OVER (
            PARTITION BY brand ORDER BY capacity_bytes DESC NULLS LAST
        )::INTEGER AS brand_wise_ranking
    FROM branded
)
SELECT brand_wise_ranking, count(DISTINCT brand) AS brands, count(*) AS reports
FROM ranked
GROUP BY brand_wise_ranking
