WITH shown AS (
    SELECT msg_offset, device.mid, ts, page.page_id, page.page_item
    FROM app_messages
    WHERE is_page AND device.mid IS NOT NULL AND event_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY device.mid, ts, page.page_id ORDER BY msg_offset) = 1
)
SELECT page_id, display_type, pos_id, count(*) AS impressions, count(*) FILTER (opened) AS clicked,
    clicked / impressions AS click_rate
FROM (
    SELECT s.page_id, field['display_type'] AS display_type, field['pos_id'] AS pos_id, EXISTS (
        SELECT * FROM shown v
        WHERE v.mid = s.mid AND v.page_id = 'detail' AND v.page_item = e.item AND v.ts - s.ts BETWEEN 1 AND 1800000
    ) AS opened
    FROM shown s JOIN (SELECT *, field['item'] AS item FROM page_elements) e USING (msg_offset)
    WHERE kind = 'displays' AND field['item_type'] = 'sku_id' AND item IS NOT NULL
)
GROUP BY page_id, display_type, pos_id
