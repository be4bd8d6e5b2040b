WITH all_keys (table_name, key_value) AS (
    SELECT 'products', product_id::VARCHAR FROM products
    UNION ALL
    SELECT 'accounts', customer_id::VARCHAR FROM accounts
    UNION ALL
    SELECT 'account_transactions', nullif(transaction_id, '') FROM account_transactions
)
SELECT
    table_name,
    key_value,
    CASE WHEN key_value IS NULL THEN 'null_key' ELSE 'repeated_key' END AS violation,
    count(*) AS row_count
FROM all_keys
GROUP BY 1, 2
HAVING key_value IS NULL OR count(*) > 1
