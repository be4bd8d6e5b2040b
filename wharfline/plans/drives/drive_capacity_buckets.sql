SELECT
    model,
    max(capacity_bytes) AS model_capacity,
    count(*) AS reports,
    (ntile(4) OVER (ORDER BY max(capacity_bytes) DESC NULLS LAST, model))::INTEGER AS bucket
FROM drive_stats
WHERE model IS NOT NULL
GROUP BY 1
