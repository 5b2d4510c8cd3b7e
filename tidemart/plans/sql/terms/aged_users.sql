-- Users with their age in whole years on the report day, and the day on which they registered.
SELECT *,
    CAST(CASE
        WHEN born <= DATE '2025-02-28' THEN 2025 - year(born) - CAST(strftime(born, '%m-%d') > '02-28' AS INT)
        ELSE 2025 - year(born) + CAST(strftime(born, '%m-%d') < '02-28' AS INT)
    END AS INT) AS age,
    CASE WHEN age < 20 THEN 1 WHEN age < 30 THEN 2 WHEN age >= 30 THEN 3 END AS band
FROM (
    SELECT *,
        CASE WHEN birthday SIMILAR TO '\d{4}-\d\d-\d\d' AND birthday >= '0001'
            THEN try_cast(birthday AS DATE) END AS born,
        CASE WHEN create_time SIMILAR TO '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d' AND create_time >= '0001'
            THEN CAST(try_cast(create_time[:10] AS DATE) AS VARCHAR) END AS registered
    FROM user_info
)
