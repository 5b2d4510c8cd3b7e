SELECT id, user_id, order_status, total_amount, create_time, operate_time, CAST(NULL AS BIGINT) AS changed_ts
FROM current_orders
WHERE id NOT IN (SELECT id FROM order_changes)
UNION ALL
SELECT id, user_id, order_status, try_cast(field['total_amount'] AS DOUBLE), field['create_time'],
    field['operate_time'], ts
FROM order_changes
QUALIFY row_number() OVER (PARTITION BY id ORDER BY ts DESC NULLS LAST, msg_offset DESC) = 1 AND op <> 'D'
