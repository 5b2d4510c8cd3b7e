SELECT days, CAST(place AS INT) AS position, if(place = 8, '其他', min(category_name)) AS category_name,
    CAST(sum(sold) AS BIGINT) AS lines, sum(spent) AS amount,
    sum(sold) / sum(sum(sold)) OVER (PARTITION BY days) AS share
FROM (
    SELECT days, category_name, count(*) AS sold, sum(paid) AS spent,
        if(category_name IS NULL, 8, least(8, row_number() OVER (
            PARTITION BY days ORDER BY category_name IS NULL, count(*) DESC, category_name
        ))) AS place
    FROM period_lines
    GROUP BY days, category_name
)
GROUP BY days, place
