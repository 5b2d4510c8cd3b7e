-- Views of a known product's page.
SELECT p.*, s.id AS sku_id, s.category_name
FROM page_rows p JOIN sku_info s ON p.page_item = CAST(s.id AS VARCHAR)
WHERE page_id = 'detail'
