WITH known AS (
    SELECT * FROM (
        SELECT table_name, id, msg_offset, if(table_name = 'user_info', field['gender'], field['name']) AS value
        FROM change_events
        WHERE op IS NOT NULL
        UNION ALL
        SELECT 'user_info', id, NULL, gender FROM user_info
        UNION ALL
        SELECT 'base_province', id, NULL, name FROM base_province
    )
    QUALIFY row_number() OVER (PARTITION BY table_name, id ORDER BY msg_offset DESC NULLS FIRST) = 1
), wide AS (
    SELECT 'dau' AS wide_table, dt, mid AS row_key, user_id, province_id FROM first_visits
    UNION ALL
    SELECT 'order', create_date, CAST(d.id AS VARCHAR), CAST(user_id AS VARCHAR), CAST(province_id AS VARCHAR)
    FROM current_lines d JOIN current_orders o ON d.order_id = o.id
)
SELECT wide_table, dt, row_key, u.value AS user_gender, p.value AS province_name,
    CAST(u.msg_offset IS NOT NULL AS INT) + CAST(p.msg_offset IS NOT NULL AS INT) AS repaired
FROM wide
LEFT JOIN (FROM known WHERE table_name = 'user_info') u ON user_id = CAST(u.id AS VARCHAR)
LEFT JOIN (FROM known WHERE table_name = 'base_province') p ON province_id = CAST(p.id AS VARCHAR)
