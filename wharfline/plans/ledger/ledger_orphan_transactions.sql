SELECT transaction_id, 'product_id' AS foreign_key, product_id AS missing_value
FROM account_transactions
ANTI JOIN products USING (product_id)
WHERE product_id IS NOT NULL
UNION ALL
SELECT transaction_id, 'account_id', account_id
FROM account_transactions
ANTI JOIN accounts ON account_id = customer_id
WHERE account_id IS NOT NULL
