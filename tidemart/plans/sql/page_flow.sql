SELECT days, step, source_page, target_page, count(*) AS moves
FROM (
    SELECT first(dt) OVER visit AS started, row_number() OVER visit AS step,
        coalesce(page_id, '(unknown)') AS source_page,
        lead(coalesce(page_id, '(unknown)'), 1, '(exit)') OVER visit AS target_page
    FROM visit_views
    WINDOW visit AS (PARTITION BY mid, session_no ORDER BY ts, msg_offset)
)
JOIN periods ON started BETWEEN first_day AND last_day
GROUP BY ALL
