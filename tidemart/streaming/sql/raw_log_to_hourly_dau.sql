SELECT dt, hr, count(*) AS devices, count(id) AS known_users,
    CAST(sum(count(*)) OVER (PARTITION BY dt) AS BIGINT) AS day_total
FROM (
    SELECT strftime(event_time, '%Y-%m-%d') AS dt, strftime(event_time, '%H') AS hr, device.user_id
    FROM app_messages
    WHERE is_page AND device.mid IS NOT NULL AND event_time IS NOT NULL AND page.last_page_id IS NULL
    QUALIFY row_number() OVER (PARTITION BY dt, device.mid ORDER BY msg_offset) = 1
)
LEFT JOIN user_info ON user_id = CAST(id AS VARCHAR)
GROUP BY dt, hr
