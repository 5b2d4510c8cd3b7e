WITH topics AS (
    SELECT 'log_router' AS group_id, 'app_log' AS topic, shard, msg_offset FROM app_log
    UNION SELECT 'change_router', 'db_changes', shard, msg_offset FROM db_changes
    UNION SELECT 'dau', 'page_log', shard, msg_offset FROM page_log
    UNION SELECT 'order_wide', 'order_info', shard, msg_offset FROM order_info
    UNION SELECT 'order_wide', 'order_detail', shard, msg_offset FROM order_detail
), placed AS (
    SELECT group_id, topic, shard, msg_offset, next_offset
    FROM topics FULL JOIN consumer_offsets USING (group_id, topic, shard)
    WHERE group_id || ' ' || topic IN (
        'log_router app_log', 'change_router db_changes', 'dau page_log',
        'order_wide order_info', 'order_wide order_detail'
    )
), delivered AS (
    SELECT topic, msg_offset FROM placed WHERE msg_offset >= next_offset
), pairs AS (
    SELECT d.msg_offset AS line_offset, o.msg_offset AS order_offset
    FROM timely_pairs
    WHERE d.msg_offset IN (SELECT msg_offset FROM delivered WHERE topic = 'order_detail')
        AND o.msg_offset IN (SELECT msg_offset FROM delivered WHERE topic = 'order_info')
    QUALIFY row_number() OVER (PARTITION BY d.id ORDER BY d.msg_offset DESC, o.msg_offset DESC) = 1
), written AS (
    SELECT topic, msg_offset,
        CAST(is_error OR NOT has_common AS INT) + CAST(is_page AS INT) + CAST(is_start AS INT) AS records
    FROM app_messages JOIN delivered USING (msg_offset)
    WHERE topic = 'app_log'
    UNION ALL
    SELECT topic, msg_offset, 1 FROM page_elements JOIN delivered USING (msg_offset) WHERE topic = 'app_log'
    UNION ALL
    SELECT topic, msg_offset, 1
    FROM routed_changes JOIN delivered USING (msg_offset)
    WHERE topic = 'db_changes' AND (kind = 'fact' OR kind = 'dim' AND row_id IS NOT NULL)
    QUALIFY kind = 'fact' OR msg_offset = max(msg_offset) OVER (PARTITION BY kind, upper(table_name), row_id)
    UNION ALL
    SELECT topic, min(msg_offset), 1
    FROM entry_views JOIN delivered USING (msg_offset)
    WHERE topic = 'page_log'
    GROUP BY topic, dt, mid
    UNION ALL
    SELECT unnest(['order_detail', 'order_info']), unnest([line_offset, order_offset]), 1 FROM pairs
)
SELECT group_id, topic, shard, next_offset AS start_offset,
    count(*) FILTER (msg_offset >= next_offset) AS messages,
    CAST(coalesce(sum(records), 0) AS BIGINT) AS records,
    greatest(next_offset, max(msg_offset) + 1) AS committed_offset
FROM placed
LEFT JOIN (SELECT topic, msg_offset, sum(records) AS records FROM written GROUP BY ALL) USING (topic, msg_offset)
GROUP BY group_id, topic, shard, next_offset
