-- The lines of each period with their product's model, brand and category.
SELECT days, l.*, spu_id, tm_name, category_name
FROM sold_lines l
JOIN periods ON create_date BETWEEN first_day AND last_day
LEFT JOIN sku_info s ON l.sku_id = s.id
