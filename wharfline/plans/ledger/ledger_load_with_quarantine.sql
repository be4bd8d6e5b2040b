WITH product_verdicts AS (
    SELECT
        product_id AS id,
        CASE
            WHEN product_id IS NULL THEN 'null_key'
            WHEN count(*) OVER (PARTITION BY product_id) > 1 THEN 'repeated_key'
            WHEN length(product_code) > 10 THEN 'bad_value'
            ELSE 'loaded'
        END AS verdict
    FROM products
),
account_verdicts AS (
    SELECT
        customer_id AS id,
        CASE
            WHEN customer_id IS NULL THEN 'null_key'
            WHEN count(*) OVER (PARTITION BY customer_id) > 1 THEN 'repeated_key'
            WHEN length(zip_code) > 10
                OR greatest(length(first_name), length(last_name), length(city), length(state)) > 50
                OR length(join_date) > 10
                OR coalesce(TRY_CAST(join_date AS DATE)::VARCHAR, '') <> join_date
                THEN 'bad_value'
            ELSE 'loaded'
        END AS verdict
    FROM accounts
),
transaction_verdicts AS (
    SELECT
        nullif(transaction_id, '') AS id,
        CASE
            WHEN coalesce(transaction_id, '') = '' THEN 'null_key'
            WHEN count(*) OVER (PARTITION BY transaction_id) > 1 THEN 'repeated_key'
            WHEN length(transaction_id) > 50
                OR length(product_code) > 10
                OR length(transaction_date) > 10
                OR coalesce(TRY_CAST(transaction_date AS DATE)::VARCHAR, '') <> transaction_date
                OR NOT regexp_full_match(quantity, '(-?\d+)?')
                OR (quantity <> '' AND TRY_CAST(quantity AS INTEGER) IS NULL)
                THEN 'bad_value'
            WHEN (product_id IS NOT NULL AND product.id IS NULL)
                OR (account_id IS NOT NULL AND account.id IS NULL)
                THEN 'orphan'
            ELSE 'loaded'
        END AS verdict
    FROM account_transactions
    LEFT JOIN product_verdicts AS product ON product.id = product_id AND product.verdict = 'loaded'
    LEFT JOIN account_verdicts AS account ON account.id = account_id AND account.verdict = 'loaded'
)
SELECT 'products' AS table_name, id::VARCHAR AS key_value, verdict FROM product_verdicts
UNION ALL
SELECT 'accounts', id::VARCHAR, verdict FROM account_verdicts
UNION ALL
SELECT 'account_transactions', id, verdict FROM transaction_verdicts
