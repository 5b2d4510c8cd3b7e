SELECT row_number() OVER (ORDER BY len([t FOR t IN tokens IF t IN terms]) / len(tokens) DESC, detail_id) AS hit_no,
    detail_id, create_time, coalesce(order_price, 0) AS order_price, p.name AS province_name,
    array_to_string([if(lower(x) IN terms, '<em>' || x || '</em>', x) FOR x IN pieces], '') AS sku_name,
    sku_num, coalesce(total_amount, 0) AS total_amount, age AS user_age, gender AS user_gender,
    count(*) OVER () AS total
FROM keyword_hits LEFT JOIN base_province p ON province_id = p.id
WHERE create_date = '2025-02-28'
QUALIFY hit_no <= 20
