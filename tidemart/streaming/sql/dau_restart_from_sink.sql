SELECT dt, mid, hr, msg_offset, if(msg_offset < next_offset, 1, 2) AS run_no
FROM entry_views v
LEFT JOIN consumer_offsets c ON c.shard = v.shard AND topic = 'page_log' AND group_id = 'dau'
QUALIFY row_number() OVER (PARTITION BY dt, mid ORDER BY run_no, msg_offset) = 1
