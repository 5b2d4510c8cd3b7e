WITH counted AS (
    SELECT msg_offset, strftime(event_time, '%Y-%m-%d') AS dt, page AS own
    FROM app_messages
    WHERE is_page AND device.mid IS NOT NULL AND event_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY device.mid, ts, page.page_id ORDER BY msg_offset) = 1
), events AS (
    SELECT dt, own.page_item AS item, 'view' AS kind, NULL AS action, 0 AS units, CAST(0 AS DOUBLE) AS amount
    FROM counted
    WHERE own.page_item_type = 'sku_id'
    UNION ALL
    SELECT dt, field['item'], kind, if(kind = 'actions', field['action_id'], NULL), 0, 0
    FROM page_elements JOIN counted USING (msg_offset)
    WHERE field['item_type'] = 'sku_id'
    UNION ALL
    SELECT create_date, field['sku_id'], 'line', NULL,
        CASE WHEN field['sku_num'] SIMILAR TO '-?\d+' THEN try_cast(field['sku_num'] AS BIGINT) END,
        try_cast(field['split_total_amount'] AS DOUBLE)
    FROM dated_changes
    WHERE table_name = 'order_detail' AND op = 'I'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY msg_offset DESC) = 1
)
SELECT dt, id AS sku_id,
    count(*) FILTER (kind = 'displays') AS displays,
    count(*) FILTER (kind = 'view') AS views,
    count(*) FILTER (action = 'favor_add') AS favorites,
    count(*) FILTER (action = 'cart_add') AS cart_adds,
    count(*) FILTER (kind = 'line') AS lines,
    CAST(coalesce(sum(units), 0) AS BIGINT) AS units,
    coalesce(sum(amount), 0) AS amount
FROM events JOIN sku_info ON item = CAST(id AS VARCHAR)
WHERE dt IS NOT NULL AND (kind <> 'actions' OR action IN ('favor_add', 'cart_add'))
GROUP BY dt, id
