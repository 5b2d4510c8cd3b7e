SELECT dt, count(*) AS visits,
    count(*) FILTER (streamed.msg_offset <> earliest.msg_offset) AS corrected,
    count(*) FILTER (streamed.hr <> earliest.hr) AS hour_changed
FROM first_visits streamed
JOIN (
    SELECT * FROM entry_views QUALIFY row_number() OVER (PARTITION BY dt, mid ORDER BY ts, msg_offset) = 1
) earliest USING (dt, mid)
GROUP BY dt
