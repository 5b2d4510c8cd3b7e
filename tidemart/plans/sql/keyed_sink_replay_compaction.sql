SELECT id AS detail_id,
    CASE WHEN create_time SIMILAR TO '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d' AND create_time >= '0001'
        AND try_cast(create_time AS TIMESTAMP) IS NOT NULL THEN create_time[:10] ELSE 'unknown' END AS dt,
    msg_offset, order_id, sku_num, split_total_amount
FROM current_lines
