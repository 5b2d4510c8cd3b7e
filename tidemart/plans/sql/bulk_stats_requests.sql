WITH shown AS (
    SELECT request_id, gender, age, band, sum(paid) AS amount
    FROM (
        SELECT request_id, paid, if(group_field = 'gender', gender, NULL) AS gender,
            if(group_field = 'age', age, NULL) AS age, if(group_field = 'age', band, NULL) AS band
        FROM request_hits
        WHERE endpoint = 'statsByItem'
    )
    WHERE gender IS NOT NULL OR age IS NOT NULL
    GROUP BY request_id, gender, age, band
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY count(*) DESC, gender, age) <= 100
)
SELECT request_id, CASE gender WHEN 'F' THEN '女' WHEN 'M' THEN '男' ELSE gender END AS name, sum(amount) AS value
FROM shown
WHERE gender IS NOT NULL
GROUP BY ALL
UNION ALL
SELECT request_id, name, sum(if(shown.band = age_bands.band, amount, 0))
FROM shown JOIN age_bands ON age IS NOT NULL
GROUP BY ALL
