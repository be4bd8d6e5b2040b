WITH parsed AS (
    SELECT
        CASE WHEN birthyear BETWEEN 1000 AND 9999
            THEN floor((DATE '2019-12-31' - make_date(birthyear, 1, 1)) / 365.25)::INTEGER
        END AS age,
        CASE WHEN regexp_full_match(replace(tripduration, ',', ''), '-?\d+(\.\d+)?')
            THEN TRY_CAST(replace(tripduration, ',', '') AS DOUBLE) END AS duration
    FROM trips
),
ages AS (
    SELECT age, max(duration) AS longest
    FROM parsed
    WHERE age IS NOT NULL AND duration IS NOT NULL
    GROUP BY 1
)
(SELECT 'youngest' AS list, * FROM ages ORDER BY age LIMIT 10)
UNION ALL
(SELECT 'oldest', * FROM ages ORDER BY age DESC LIMIT 10)
