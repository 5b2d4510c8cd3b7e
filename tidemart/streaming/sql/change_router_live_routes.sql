WITH lists AS (
    SELECT 'before' AS phase, table_name, kind FROM table_routes
    UNION
    SELECT 'after', table_name, kind FROM table_routes WHERE (table_name, kind) <> ('coupon_use', 'fact')
    UNION
    SELECT 'after', 'payment_info', 'fact'
)
SELECT if(kind = 'fact', 'DWD_' || upper(table_name) || '_' || op || '_1018', 'DIM:' || upper(table_name)) AS target,
    phase, count(*) AS messages, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset
FROM (SELECT *, if(arrival_us < epoch_us(TIMESTAMP '2025-03-04'), 'before', 'after') AS phase FROM change_events)
JOIN lists USING (phase, table_name)
WHERE op IS NOT NULL AND has_data AND (kind = 'fact' OR kind = 'dim' AND row_id IS NOT NULL)
GROUP BY ALL
