WITH models AS (
    SELECT
        model,
        max(capacity_bytes) AS model_capacity,
        dense_rank() OVER (ORDER BY max(capacity_bytes) DESC NULLS LAST) AS place
    FROM drive_stats
    WHERE model IS NOT NULL
    GROUP BY 1
)
SELECT report_date, serial_number, model, model_capacity, place::INTEGER AS storage_ranking
FROM drive_stats
LEFT JOIN models USING (model)
