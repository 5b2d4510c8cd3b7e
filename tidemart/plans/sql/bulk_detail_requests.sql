SELECT request_id,
    row_number() OVER (
        PARTITION BY request_id ORDER BY len([t FOR t IN tokens IF t IN terms]) / len(tokens) DESC, detail_id
    ) AS hit_no,
    detail_id,
    array_to_string([if(lower(x) IN terms, '<em>' || x || '</em>', x) FOR x IN pieces], '') AS sku_name,
    count(*) OVER (PARTITION BY request_id) AS total
FROM request_hits
WHERE endpoint = 'detailByItem' AND coalesce(page_size, 20) >= 1
QUALIFY (hit_no - 1) // coalesce(page_size, 20) + 1 = coalesce(page_no, 1)
