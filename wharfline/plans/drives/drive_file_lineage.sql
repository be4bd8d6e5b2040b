WITH named AS (
    SELECT
        source_path,
        report_date,
        serial_number,
        regexp_replace(
            regexp_replace(split_part(source_path, '/', -1), '\.[^.]*$', ''), '\.[^.]*$', ''
        ) AS source_file
    FROM drive_stats
)
SELECT *, TRY_CAST(regexp_extract(source_file, '\d{4}-\d{2}-\d{2}') AS DATE) AS file_date
FROM named
