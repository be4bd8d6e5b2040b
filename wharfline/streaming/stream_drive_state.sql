SELECT DISTINCT ON (serial_number)
    serial_number,
    min(report_date) OVER drive AS first_date,
    max(report_date) OVER drive AS last_date,
    (count(DISTINCT report_date) OVER drive)::INTEGER AS days_reported,
    min(CASE WHEN failure = 1 THEN report_date END) OVER drive AS failed_on,
    model,
    capacity_bytes
FROM drive_stats
WHERE report_date IS NOT NULL AND serial_number <> ''
WINDOW drive AS (PARTITION BY serial_number)
ORDER BY report_date DESC, capacity_bytes DESC NULLS LAST, model DESC NULLS LAST
