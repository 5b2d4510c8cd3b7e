WITH deciding AS (
    SELECT * FROM dated_changes
    QUALIFY row_number() OVER (PARTITION BY table_name, id ORDER BY ts DESC NULLS LAST, msg_offset DESC) = 1
), remaining_orders AS (
    SELECT id, create_date, order_status, total_amount, user_id, province_id
    FROM current_orders
    WHERE id NOT IN (SELECT id FROM deciding WHERE table_name = 'order_info')
    UNION ALL
    SELECT id, create_date, field['order_status'], try_cast(field['total_amount'] AS DOUBLE),
        ids['user_id'], ids['province_id']
    FROM deciding
    WHERE table_name = 'order_info' AND op <> 'D'
), remaining_lines AS (
    SELECT id, order_id, sku_name, split_total_amount
    FROM current_lines
    WHERE id NOT IN (SELECT id FROM deciding WHERE table_name = 'order_detail')
    UNION ALL
    SELECT id, ids['order_id'], field['sku_name'], try_cast(field['split_total_amount'] AS DOUBLE)
    FROM deciding
    WHERE table_name = 'order_detail' AND op <> 'D'
)
SELECT d.id AS detail_id, order_id, create_date, order_status, coalesce(total_amount, 0) AS total_amount, sku_name,
    coalesce(split_total_amount, 0) AS split_total_amount, gender AS user_gender, p.name AS province_name
FROM remaining_lines d
JOIN remaining_orders o ON order_id = o.id
LEFT JOIN user_info u ON user_id = u.id
LEFT JOIN base_province p ON province_id = p.id
