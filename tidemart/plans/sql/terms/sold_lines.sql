-- Current lines with their order, their buyer and the pieces and tokens of their title.
SELECT d.id AS detail_id, d.* EXCLUDE (id), coalesce(split_total_amount, 0) AS paid,
    o.create_date, o.create_ms, o.user_id, o.province_id, o.total_amount, u.gender, u.age, u.band,
    regexp_extract_all(sku_name, '\p{Han}|(?:[^\PL\p{Han}]|[^\PN\p{Han}])+|[^\pL\pN\p{Han}]+') AS pieces,
    [lower(piece) FOR piece IN pieces IF regexp_matches(piece, '[\pL\pN\p{Han}]')] AS tokens
FROM current_lines d
JOIN current_orders o ON d.order_id = o.id
LEFT JOIN aged_users u ON o.user_id = u.id
