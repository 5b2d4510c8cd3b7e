SELECT 'DEAD_LETTER' AS topic, msg_offset, 0 AS item_no, NULL AS mid, NULL AS ts
FROM app_messages WHERE NOT is_error AND NOT has_common
UNION ALL
SELECT 'DWD_ERROR_LOG_TOPIC', msg_offset, 0, device.mid, ts FROM app_messages WHERE is_error
UNION ALL
SELECT 'DWD_PAGE_LOG_TOPIC', msg_offset, 0, device.mid, ts FROM app_messages WHERE is_page
UNION ALL
SELECT 'DWD_START_LOG_TOPIC', msg_offset, 0, device.mid, ts FROM app_messages WHERE is_start
UNION ALL
SELECT if(kind = 'displays', 'DWD_PAGE_DISPLAY_TOPIC', 'DWD_PAGE_ACTION_TOPIC'), msg_offset, item_no, device.mid, ts
FROM page_elements
