SELECT d.id AS detail_id, d.order_id, d.sku_id, coalesce(d.order_price, 0) AS order_price, d.sku_num, d.sku_name,
    coalesce(d.split_total_amount, 0) AS split_total_amount,
    coalesce(d.split_activity_amount, 0) AS split_activity_amount,
    coalesce(d.split_coupon_amount, 0) AS split_coupon_amount,
    o.province_id, o.order_status, o.user_id,
    coalesce(o.total_amount, 0) AS total_amount,
    coalesce(o.activity_reduce_amount, 0) AS activity_reduce_amount,
    coalesce(o.coupon_reduce_amount, 0) AS coupon_reduce_amount,
    coalesce(o.original_total_amount, 0) AS original_total_amount,
    coalesce(o.feight_fee, 0) AS feight_fee,
    coalesce(o.feight_fee_reduce, 0) AS feight_fee_reduce,
    o.expire_time, o.refundable_time, d.create_time, o.operate_time, o.create_date, o.create_hour,
    p.name AS province_name, area_code AS province_area_code, iso_3166_2 AS province_3166_2_code,
    iso_code AS province_iso_code, age AS user_age, gender AS user_gender
FROM standing_pairs
LEFT JOIN aged_users u ON o.user_id = u.id
LEFT JOIN base_province p ON o.province_id = p.id
