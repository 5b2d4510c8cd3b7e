WITH lookups AS (
    SELECT DISTINCT 'page_log' AS source, msg_offset, user_id, province_id FROM page_log WHERE last_page_id IS NULL
    UNION ALL
    SELECT 'order_info', msg_offset, CAST(user_id AS VARCHAR), CAST(province_id AS VARCHAR) FROM current_orders
), failed AS (
    SELECT source, 'user_info' AS dimension, user_id AS lookup_key, id
    FROM lookups LEFT JOIN aged_users ON user_id = CAST(id AS VARCHAR)
    WHERE born IS NULL
    UNION ALL
    SELECT source, 'base_province', province_id, id
    FROM lookups LEFT JOIN base_province ON province_id = CAST(id AS VARCHAR)
    WHERE id IS NULL
)
SELECT source, dimension, lookup_key,
    CASE WHEN lookup_key IS NULL THEN 'null_key' WHEN id IS NULL THEN 'not_found' ELSE 'bad_birthday' END AS problem,
    count(*) AS facts
FROM failed
GROUP BY ALL
