SELECT days, p.id AS province_id, name AS province_name, iso_3166_2, count(o.id) AS order_count,
    coalesce(sum(total_amount), 0) AS order_amount
FROM periods
JOIN base_province p ON true
LEFT JOIN current_orders o ON o.province_id = p.id AND create_date BETWEEN first_day AND last_day
GROUP BY ALL
UNION ALL
SELECT days, NULL, NULL, NULL, count(*), coalesce(sum(total_amount), 0)
FROM current_orders o JOIN periods ON create_date BETWEEN first_day AND last_day
WHERE NOT EXISTS (SELECT * FROM base_province p WHERE p.id = o.province_id)
GROUP BY days
