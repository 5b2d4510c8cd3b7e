SELECT * FROM (
    SELECT id, login_name, gender, birthday, user_level, create_time, NULL AS last_op, NULL AS last_offset
    FROM user_info
    UNION ALL
    SELECT id, field['login_name'], gender, birthday, field['user_level'], field['create_time'], op, msg_offset
    FROM user_changes
)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_offset DESC NULLS LAST) = 1
