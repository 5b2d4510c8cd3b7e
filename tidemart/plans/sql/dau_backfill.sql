SELECT v.dt, v.mid, v.hr, v.msg_offset, v.ts, v.channel, v.page_id, u.gender AS user_gender,
    p.name AS province_name, s.hr AS streamed_hr, s.msg_offset <> v.msg_offset AS corrected
FROM entry_views v
JOIN first_visits s ON s.dt = v.dt AND s.mid = v.mid
LEFT JOIN user_info u ON v.user_id = CAST(u.id AS VARCHAR)
LEFT JOIN base_province p ON v.province_id = CAST(p.id AS VARCHAR)
QUALIFY row_number() OVER (PARTITION BY v.dt, v.mid ORDER BY v.ts, v.msg_offset) = 1
