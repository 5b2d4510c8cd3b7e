SELECT msg_offset, item_no, device.*, page.*,
    field['display_type'] AS display_type, field['item'] AS display_item, field['item_type'] AS display_item_type,
    field['order'] AS display_order, field['pos_id'] AS display_pos_id, ts
FROM page_elements
WHERE kind = 'displays'
