SELECT d.id AS detail_id, d.order_id,
    CASE
        WHEN o.msg_offset < a.next_offset AND d.msg_offset < b.next_offset THEN 'before'
        WHEN o.msg_offset < a.next_offset THEN 'order_waited'
        WHEN d.msg_offset < b.next_offset THEN 'detail_waited'
        ELSE 'after'
    END AS state
FROM standing_pairs
LEFT JOIN consumer_offsets a ON a.shard = o.shard AND a.topic = 'order_info' AND a.group_id = 'order_wide'
LEFT JOIN consumer_offsets b ON b.shard = d.shard AND b.topic = 'order_detail' AND b.group_id = 'order_wide'
