-- One row per visit.
SELECT mid, session_no, min(ts) AS start_ts, max(ts) AS end_ts,
    first(page_id ORDER BY ts, msg_offset) AS entry_page,
    last(page_id ORDER BY ts, msg_offset) AS exit_page,
    first(channel ORDER BY ts, msg_offset) AS channel,
    first(user_id ORDER BY ts, msg_offset) FILTER (user_id IS NOT NULL) AS user_id,
    count(*) AS views,
    try_cast(sum(greatest(during_time, 0)) AS BIGINT) AS dwell_ms,
    first(is_new ORDER BY ts, msg_offset) AS is_new,
    min(dt) AS dt
FROM visit_views
GROUP BY mid, session_no
