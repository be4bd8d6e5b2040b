WITH sizes (table_name, row_count, column_count) AS (
    SELECT 'rides', count(*), (SELECT count(*) FROM (DESCRIBE rides))
    FROM rides
    UNION ALL
    SELECT 'trips', count(*), (SELECT count(*) FROM (DESCRIBE trips))
    FROM trips
    UNION ALL
    SELECT 'drive_stats', count(*), (SELECT count(*) FROM (DESCRIBE drive_stats))
    FROM drive_stats
    UNION ALL
    SELECT 'vehicles', count(*), (SELECT count(*) FROM (DESCRIBE vehicles))
    FROM vehicles
    UNION ALL
    SELECT 'products', count(*), (SELECT count(*) FROM (DESCRIBE products))
    FROM products
    UNION ALL
    SELECT 'accounts', count(*), (SELECT count(*) FROM (DESCRIBE accounts))
    FROM accounts
    UNION ALL
    SELECT 'account_transactions', count(*), (SELECT count(*) FROM (DESCRIBE account_transactions))
    FROM account_transactions
)
SELECT table_name, row_count, column_count::INTEGER AS column_count
FROM sizes
