WITH typed AS (
    SELECT
        customer_id,
        nullif(first_name, '') AS first_name,
        nullif(last_name, '') AS last_name,
        nullif(address_1, '') AS address_1,
        nullif(address_2, '') AS address_2,
        nullif(city, '') AS city,
        nullif(state, '') AS state,
        nullif(zip_code, '') AS zip_code,
        CASE WHEN length(join_date) = 10 AND TRY_CAST(join_date AS DATE)::VARCHAR = join_date
            THEN TRY_CAST(join_date AS DATE) END AS join_date,
        received_at
    FROM accounts
)
SELECT DISTINCT ON (customer_id)
    *,
    CASE
        WHEN max(received_at) OVER (PARTITION BY customer_id) < '2022-07-01' THEN 'kept'
        WHEN min(received_at) OVER (PARTITION BY customer_id) >= '2022-07-01' THEN 'inserted'
        ELSE 'updated'
    END AS change
FROM typed
WHERE customer_id IS NOT NULL
ORDER BY
    received_at DESC,
    first_name NULLS LAST,
    last_name NULLS LAST,
    address_1 NULLS LAST,
    address_2 NULLS LAST,
    city NULLS LAST,
    state NULLS LAST,
    zip_code NULLS LAST,
    join_date NULLS LAST
