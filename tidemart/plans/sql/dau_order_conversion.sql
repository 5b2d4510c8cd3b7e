WITH traffic AS (
    SELECT dt, p.id AS province_id, count(*) AS devices, count(DISTINCT user_id) AS users,
        count(DISTINCT buyer) AS converted_users
    FROM first_visits v
    LEFT JOIN base_province p ON v.province_id = CAST(p.id AS VARCHAR)
    LEFT JOIN (SELECT DISTINCT create_date, CAST(user_id AS VARCHAR) AS buyer FROM current_orders)
        ON create_date = dt AND buyer = user_id
    GROUP BY dt, p.id
), sales AS (
    SELECT create_date AS dt, p.id AS province_id, count(*) AS orders, sum(total_amount) AS amount
    FROM current_orders o LEFT JOIN base_province p ON o.province_id = p.id
    WHERE create_date IS NOT NULL
    GROUP BY create_date, p.id
)
SELECT coalesce(t.dt, s.dt) AS dt, coalesce(t.province_id, s.province_id) AS province_id,
    coalesce(devices, 0) AS devices, coalesce(users, 0) AS users, coalesce(converted_users, 0) AS converted_users,
    coalesce(s.orders, 0) AS orders, coalesce(amount, 0) AS order_amount
FROM traffic t FULL JOIN sales s ON t.dt = s.dt AND t.province_id IS NOT DISTINCT FROM s.province_id
