SELECT create_date, token, count(*) AS lines, count(DISTINCT order_id) AS orders,
    count(DISTINCT user_id) AS buyers, sum(paid) AS amount
FROM (SELECT *, unnest(list_distinct(tokens)) AS token FROM sold_lines)
WHERE create_date IS NOT NULL
GROUP BY ALL
