WITH facts AS (
    SELECT *, ids['order_id'] AS order_id FROM routed_changes WHERE kind = 'fact' AND op = 'I' AND id IS NOT NULL
), pairs AS (
    SELECT d.id AS detail_id, o.id AS order_id, o.field['create_time'] AS placed, d.field['sku_name'] AS sku_name,
        coalesce(try_cast(d.field['split_total_amount'] AS DOUBLE), 0) AS split_total_amount,
        o.ids['user_id'] AS user_id, o.ids['province_id'] AS province_id, o.msg_offset AS position
    FROM facts d JOIN facts o ON d.order_id = o.id AND abs(d.arrival_us - o.arrival_us) <= 86400000000
    WHERE d.table_name = 'order_detail' AND o.table_name = 'order_info'
    QUALIFY row_number() OVER (PARTITION BY d.id ORDER BY d.msg_offset DESC, o.msg_offset DESC) = 1
), versions AS (
    SELECT table_name, id, msg_offset, if(table_name = 'user_info', field['gender'], field['name']) AS value
    FROM routed_changes
    WHERE kind = 'dim'
    UNION ALL
    SELECT 'user_info', id, NULL, gender FROM user_info
    UNION ALL
    SELECT 'base_province', id, NULL, name FROM base_province
)
SELECT detail_id, order_id,
    CASE WHEN placed SIMILAR TO '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d' AND placed >= '0001'
        AND try_cast(placed AS TIMESTAMP) IS NOT NULL THEN placed[:10] END AS create_date,
    sku_name, split_total_amount,
    (
        SELECT first(value ORDER BY msg_offset DESC NULLS LAST) FROM versions
        WHERE table_name = 'user_info' AND id = user_id AND coalesce(msg_offset < position, true)
    ) AS user_gender,
    (
        SELECT first(value ORDER BY msg_offset DESC NULLS LAST) FROM versions
        WHERE table_name = 'base_province' AND id = province_id AND coalesce(msg_offset < position, true)
    ) AS province_name
FROM pairs
