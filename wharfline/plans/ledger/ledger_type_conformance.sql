WITH rules (table_name, column_name, kind, max_length) AS (
    VALUES
        ('products', 'product_code', 'text', 10),
        ('accounts', 'first_name', 'text', 50),
        ('accounts', 'last_name', 'text', 50),
        ('accounts', 'city', 'text', 50),
        ('accounts', 'state', 'text', 50),
        ('accounts', 'zip_code', 'text', 10),
        ('accounts', 'join_date', 'date', NULL),
        ('account_transactions', 'transaction_id', 'text', 50),
        ('account_transactions', 'transaction_date', 'date', NULL),
        ('account_transactions', 'product_code', 'text', 10),
        ('account_transactions', 'quantity', 'integer', NULL)
),
cells (table_name, column_name, value) AS (
    SELECT 'products', 'product_code', product_code FROM products
    UNION ALL
    SELECT 'accounts', name, value
    FROM accounts UNPIVOT INCLUDE NULLS (
        value FOR name IN (first_name, last_name, city, state, zip_code, join_date)
    )
    UNION ALL
    SELECT 'account_transactions', name, value
    FROM account_transactions UNPIVOT INCLUDE NULLS (
        value FOR name IN (transaction_id, transaction_date, product_code, quantity)
    )
)
SELECT
    table_name,
    column_name,
    count(cells.column_name) FILTER (coalesce(value, '') = '') AS missing,
    count(*) FILTER (value <> '') AS checked,
    count(*) FILTER (
        value <> '' AND CASE kind
            WHEN 'text' THEN length(value) <= max_length
            WHEN 'date' THEN length(value) = 10 AND TRY_CAST(value AS DATE)::VARCHAR = value
            ELSE regexp_full_match(value, '-?\d+') AND TRY_CAST(value AS INTEGER) IS NOT NULL
        END IS NOT TRUE
    ) AS violations
FROM rules
LEFT JOIN cells USING (table_name, column_name)
GROUP BY 1, 2
