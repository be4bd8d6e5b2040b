WITH states AS (
    SELECT DISTINCT ON (customer_id) customer_id AS account_id, nullif(state, '') AS state
    FROM accounts
    ORDER BY received_at DESC, nullif(state, '') NULLS LAST
),
typed AS (
    SELECT
        account_id,
        product_id,
        CASE WHEN regexp_full_match(quantity, '-?\d+') THEN TRY_CAST(quantity AS INTEGER) END
            AS quantity
    FROM account_transactions
)
SELECT
    state,
    row_number() OVER (PARTITION BY state ORDER BY sum(quantity) DESC, product_id)::INTEGER AS rank,
    product_id,
    sum(quantity)::BIGINT AS units,
    count(*) AS transaction_count
FROM typed
JOIN states USING (account_id)
WHERE quantity IS NOT NULL AND product_id IN (SELECT product_id FROM products)
GROUP BY state, product_id
QUALIFY rank <= 3
