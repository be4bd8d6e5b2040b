WITH parsed AS (
    SELECT
        CASE WHEN birthyear BETWEEN 1000 AND 9999
            THEN floor((DATE '2019-12-31' - make_date(birthyear, 1, 1)) / 365.25)::INTEGER
        END AS age,
        CASE WHEN regexp_full_match(replace(tripduration, ',', ''), '-?\d+(\.\d+)?')
            THEN TRY_CAST(replace(tripduration, ',', '') AS DOUBLE) END AS duration
    FROM trips
),
pairs AS (
    SELECT age, duration AS trip_duration, count(*) AS count
    FROM parsed
    WHERE age IS NOT NULL AND duration IS NOT NULL
    GROUP BY 1, 2
)
SELECT 'longest' AS list, row_number() OVER (ORDER BY trip_duration DESC, age)::INTEGER AS rank, *
FROM pairs
QUALIFY rank <= 10
UNION ALL
SELECT 'shortest', row_number() OVER (ORDER BY trip_duration, age)::INTEGER AS rank, *
FROM pairs
QUALIFY rank <= 10
