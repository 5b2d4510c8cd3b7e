SELECT msg_offset, mid, ts,
    coalesce(fault, if(msg_offset IN (SELECT msg_offset FROM clean_views), 'kept', 'resent')) AS verdict
FROM (SELECT DISTINCT msg_offset, mid, ts FROM page_log)
JOIN (SELECT msg_offset, fault FROM judged_pages) USING (msg_offset)
