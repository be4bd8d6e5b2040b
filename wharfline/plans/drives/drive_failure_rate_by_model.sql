SELECT
    model,
    CASE WHEN contains(model, ' ') THEN split_part(model, ' ', 1) ELSE 'unknown' END AS brand,
    max(capacity_bytes) AS capacity_bytes,
    count(DISTINCT serial_number) AS drives,
    count(DISTINCT (serial_number, report_date)) AS drive_days,
    count(DISTINCT (serial_number, report_date)) FILTER (failure = 1) AS failures,
    36500 * failures / drive_days AS annual_failure_percent
FROM drive_stats
WHERE model IS NOT NULL AND serial_number IS NOT NULL AND report_date IS NOT NULL
GROUP BY model
