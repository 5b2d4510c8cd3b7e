SELECT create_date, age AS user_age,
    CAST(row_number() OVER (PARTITION BY create_date ORDER BY count(*) DESC, age) AS INT) AS position,
    count(*) AS lines, sum(paid) AS amount
FROM keyword_hits
WHERE age IS NOT NULL
GROUP BY create_date, age
QUALIFY position <= 100
