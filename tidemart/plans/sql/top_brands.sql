SELECT days, CAST(row_number() OVER (PARTITION BY days ORDER BY sum(placed) DESC, tm_name) AS INT) AS position,
    tm_name, CAST(sum(placed) AS BIGINT) AS order_count, count(user_id) AS buyers,
    count(user_id) FILTER (placed >= 2) AS repeat_buyers, sum(spent) AS amount
FROM (
    SELECT days, tm_name, user_id, count(DISTINCT order_id) AS placed, sum(paid) AS spent
    FROM period_lines
    WHERE tm_name IS NOT NULL
    GROUP BY ALL
)
GROUP BY days, tm_name
QUALIFY position <= 7
