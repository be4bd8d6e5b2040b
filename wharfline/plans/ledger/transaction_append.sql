WITH typed AS (
    SELECT
        transaction_id,
        CASE WHEN length(transaction_date) = 10
            AND TRY_CAST(transaction_date AS DATE)::VARCHAR = transaction_date
            THEN TRY_CAST(transaction_date AS DATE) END AS transaction_date,
        product_id,
        CASE WHEN regexp_full_match(quantity, '-?\d+') THEN TRY_CAST(quantity AS INTEGER) END
            AS quantity,
        account_id,
        received_at
    FROM account_transactions
)
SELECT DISTINCT ON (transaction_id) * EXCLUDE (received_at), received_at >= '2022-08-01' AS appended
FROM typed
WHERE transaction_id <> ''
ORDER BY
    received_at,
    transaction_date NULLS LAST,
    product_id NULLS LAST,
    quantity NULLS LAST,
    account_id NULLS LAST
