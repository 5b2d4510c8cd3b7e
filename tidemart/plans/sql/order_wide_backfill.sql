SELECT d.id AS detail_id, order_id, sku_id, coalesce(order_price, 0) AS order_price, sku_num, sku_name,
    coalesce(COLUMNS('^split_.*'), 0) AS '\0', province_id, order_status, user_id,
    coalesce(COLUMNS('^(total|activity|coupon|original|feight)_.*'), 0) AS '\0',
    expire_time, refundable_time, d.create_time, operate_time, create_date, create_hour,
    p.name AS province_name, area_code AS province_area_code, iso_3166_2 AS province_3166_2_code,
    iso_code AS province_iso_code, age AS user_age, gender AS user_gender
FROM current_lines d
JOIN current_orders o ON d.order_id = o.id
LEFT JOIN aged_users u ON o.user_id = u.id
LEFT JOIN base_province p ON o.province_id = p.id
