SELECT msg_offset, item_no, device.*, page.*,
    field['action_id'] AS action_id, field['item'] AS action_item, field['item_type'] AS action_item_type,
    CASE WHEN field['ts'] SIMILAR TO '-?\d+' THEN try_cast(field['ts'] AS BIGINT) END AS action_ts, ts
FROM page_elements
WHERE kind = 'actions'
