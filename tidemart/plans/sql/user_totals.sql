WITH bought AS (
    SELECT *, min(create_date) OVER (PARTITION BY user_id) AS first_bought
    FROM current_orders
    WHERE user_id IS NOT NULL AND create_date <= '2025-02-28'
)
SELECT days,
    (SELECT count(*) FROM aged_users WHERE registered IS NULL OR registered <= last_day) AS user_total,
    (SELECT count(*) FROM aged_users WHERE registered BETWEEN first_day AND last_day) AS new_users,
    (SELECT count(DISTINCT user_id) FROM bought) AS buyer_total,
    (SELECT count(DISTINCT user_id) FROM bought WHERE first_bought >= first_day) AS new_buyers,
    (SELECT sum(coalesce(total_amount, 0)) / count(DISTINCT user_id) FROM bought WHERE create_date >= first_day)
        AS amount_per_buyer
FROM periods
