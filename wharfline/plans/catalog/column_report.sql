WITH declared (table_name, position, column_name, column_type) AS (
    SELECT 'rides', row_number() OVER (), column_name, column_type
    FROM (DESCRIBE rides)
    UNION ALL
    SELECT 'trips', row_number() OVER (), column_name, column_type
    FROM (DESCRIBE trips)
    UNION ALL
    SELECT 'drive_stats', row_number() OVER (), column_name, column_type
    FROM (DESCRIBE drive_stats)
    UNION ALL
    SELECT 'vehicles', row_number() OVER (), column_name, column_type
    FROM (DESCRIBE vehicles)
    UNION ALL
    SELECT 'products', row_number() OVER (), column_name, column_type
    FROM (DESCRIBE products)
    UNION ALL
    SELECT 'accounts', row_number() OVER (), column_name, column_type
    FROM (DESCRIBE accounts)
    UNION ALL
    SELECT 'account_transactions', row_number() OVER (), column_name, column_type
    FROM (DESCRIBE account_transactions)
),
counted (table_name, column_name, null_count) AS (
    SELECT 'rides', *
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM rides) ON COLUMNS(*))
    UNION ALL
    SELECT 'trips', *
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM trips) ON COLUMNS(*))
    UNION ALL
    SELECT 'drive_stats', *
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM drive_stats) ON COLUMNS(*))
    UNION ALL
    SELECT 'vehicles', *
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM vehicles) ON COLUMNS(*))
    UNION ALL
    SELECT 'products', *
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM products) ON COLUMNS(*))
    UNION ALL
    SELECT 'accounts', *
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM accounts) ON COLUMNS(*))
    UNION ALL
    SELECT 'account_transactions', *
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM account_transactions) ON COLUMNS(*))
)
SELECT
    table_name,
    position::INTEGER AS position,
    column_name,
    CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
        ELSE lower(column_type) END AS data_type,
    null_count,
    null_count > 0 AS has_nulls
FROM declared
JOIN counted USING (table_name, column_name)
