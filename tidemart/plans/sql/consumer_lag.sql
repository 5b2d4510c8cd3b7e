SELECT c.topic, group_id, c.shard, next_offset, count(msg_offset) AS unread_rows,
    coalesce(max(epoch_us(arrived_at) // 1000) - min(epoch_us(arrived_at) // 1000), 0) AS backlog_ms
FROM consumer_offsets c
LEFT JOIN (
    SELECT 'app_log' AS topic, shard, msg_offset, arrived_at FROM app_log
    UNION ALL SELECT 'db_changes', shard, msg_offset, arrived_at FROM db_changes
    UNION ALL SELECT 'page_log', shard, msg_offset, arrived_at FROM page_log
    UNION ALL SELECT 'order_info', shard, msg_offset, arrived_at FROM order_info
    UNION ALL SELECT 'order_detail', shard, msg_offset, arrived_at FROM order_detail
) m ON m.topic = c.topic AND m.shard = c.shard AND msg_offset >= next_offset
GROUP BY ALL
