SELECT days, count(id) AS order_count, coalesce(sum(total_amount), 0) AS order_amount,
    count(DISTINCT user_id) AS order_users
FROM periods LEFT JOIN current_orders ON create_date BETWEEN first_day AND last_day
GROUP BY days
