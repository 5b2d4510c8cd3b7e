SELECT msg_offset, shard,
    CASE
        WHEN payload IS NULL OR payload SIMILAR TO '[ \t\r\n]*' THEN 'empty'
        WHEN doc IS NULL THEN 'not_object'
        WHEN NOT has_common THEN 'no_common'
        ELSE 'no_content'
    END AS reason,
    payload
FROM app_messages
WHERE NOT (is_error OR is_page OR is_start)
