SELECT o.id AS order_id, v.ts IS NOT NULL AS attributed, channel, mid, page_id AS entry_page,
    create_ms - v.ts AS lag_ms, coalesce(total_amount, 0) AS total_amount
FROM current_orders o
LEFT JOIN page_rows v
    ON v.last_page_id IS NULL AND v.user_id = CAST(o.user_id AS VARCHAR)
    AND v.ts BETWEEN create_ms - 604800000 AND create_ms
WHERE create_ms IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY o.id ORDER BY v.ts DESC, v.msg_offset) = 1
