SELECT
    report_date,
    serial_number,
    sha256(to_json([report_date::VARCHAR, serial_number])::VARCHAR) AS primary_key,
    count(*) OVER (PARTITION BY report_date, serial_number) AS key_rows
FROM drive_stats
