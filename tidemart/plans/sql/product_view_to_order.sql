SELECT v.sku_id, count(DISTINCT v.user_id) AS viewers, count(DISTINCT l.user_id) AS converted,
    converted / viewers AS rate
FROM product_views v
LEFT JOIN sold_lines l
    ON l.sku_id = v.sku_id AND CAST(l.user_id AS VARCHAR) = v.user_id AND l.create_ms - v.ts BETWEEN 0 AND 86400000
WHERE v.user_id IS NOT NULL AND v.ts IS NOT NULL
GROUP BY v.sku_id
