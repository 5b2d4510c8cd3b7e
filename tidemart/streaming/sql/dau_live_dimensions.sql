WITH arrived AS (
    -- The last hours of 9999 fall into a year of five digits here, which is written with a sign.
    SELECT event_time + INTERVAL 8 HOUR AS shop_time, strftime(shop_time, '%H') AS hr,
        if(year(shop_time) > 9999, '+', '') || strftime(shop_time, '%Y-%m-%d') AS dt,
        device, msg_offset, epoch_us(arrived_at) AS moment, CAST(make_timestamp(moment + 28800000000) AS DATE) AS today
    FROM app_messages JOIN app_log USING (msg_offset)
    WHERE is_page AND device.mid IS NOT NULL AND event_time IS NOT NULL AND page.last_page_id IS NULL
    QUALIFY row_number() OVER (PARTITION BY dt, device.mid ORDER BY msg_offset) = 1
), versions AS (
    SELECT table_name, id, msg_offset, arrival_us, field['birthday'] AS birthday,
        if(table_name = 'user_info', field['gender'], field['name']) AS value
    FROM routed_changes
    WHERE kind = 'dim'
    UNION ALL
    SELECT 'user_info', id, NULL, NULL, birthday, gender FROM user_info
    UNION ALL
    SELECT 'base_province', id, NULL, NULL, NULL, name FROM base_province
), in_force AS (
    SELECT a.msg_offset, table_name, value,
        CASE WHEN birthday SIMILAR TO '\d{4}-\d\d-\d\d' AND birthday >= '0001'
            THEN try_cast(birthday AS DATE) END AS born
    FROM (
        SELECT *, unnest(['user_info', 'base_province']) AS name, unnest([device.user_id, device.province_id]) AS key
        FROM arrived
    ) a
    JOIN versions v ON name = table_name AND key = CAST(id AS VARCHAR)
    WHERE coalesce(arrival_us < moment, true)
    QUALIFY row_number() OVER (PARTITION BY a.msg_offset, table_name ORDER BY v.msg_offset DESC NULLS LAST) = 1
)
SELECT dt, device.mid, hr, msg_offset, u.value AS user_gender,
    CAST(year(today) - year(u.born) + CASE
        WHEN u.born <= today THEN -CAST(strftime(u.born, '%m-%d') > strftime(today, '%m-%d') AS INT)
        ELSE CAST(strftime(u.born, '%m-%d') < strftime(today, '%m-%d') AS INT)
    END AS VARCHAR) AS user_age,
    p.value AS province_name
FROM arrived
LEFT JOIN (FROM in_force WHERE table_name = 'user_info') u USING (msg_offset)
LEFT JOIN (FROM in_force WHERE table_name = 'base_province') p USING (msg_offset)
