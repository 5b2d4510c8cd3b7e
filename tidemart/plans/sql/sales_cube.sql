SELECT CAST(grouping(create_date, province_id, gender, age_band) AS INT) AS rolled_up,
    create_date, province_id, gender, age_band,
    count(*) AS lines, count(DISTINCT order_id) AS orders, count(DISTINCT user_id) AS buyers, sum(paid) AS amount
FROM (SELECT *, ['under_20', '20_to_29', '30_up'][band] AS age_band FROM sold_lines)
GROUP BY CUBE (create_date, province_id, gender, age_band)
HAVING count(*) > 0
