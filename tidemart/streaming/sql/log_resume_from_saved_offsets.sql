SELECT shard, next_offset AS start_offset,
    count(*) FILTER (msg_offset >= next_offset) AS messages,
    count(*) FILTER (msg_offset >= next_offset AND is_error) AS errors,
    min(msg_offset) FILTER (msg_offset >= next_offset) AS first_offset,
    greatest(next_offset, max(msg_offset) + 1) AS committed_offset
FROM app_messages
FULL JOIN (SELECT * FROM consumer_offsets WHERE topic = 'app_log' AND group_id = 'log_router') USING (shard)
GROUP BY shard, next_offset
