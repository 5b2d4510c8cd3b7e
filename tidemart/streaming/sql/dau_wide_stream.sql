SELECT mid, user_id, province_id, channel, is_new, model, operate_system, version_code, brand, page_id, page_item,
    page_item_type, source_type, during_time, gender AS user_gender, CAST(age AS VARCHAR) AS user_age,
    p.name AS province_name, iso_code AS province_iso_code, iso_3166_2 AS province_3166_2,
    area_code AS province_area_code, dt, hr, ts
FROM first_visits
LEFT JOIN aged_users u ON user_id = CAST(u.id AS VARCHAR)
LEFT JOIN base_province p ON province_id = CAST(p.id AS VARCHAR)
