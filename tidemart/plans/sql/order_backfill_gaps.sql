SELECT c.create_date, count(*) AS lines,
    count(*) FILTER (s.d IS NULL) AS missing,
    count(*) FILTER (s.d.msg_offset <> l.msg_offset OR s.o.msg_offset <> c.msg_offset) AS outdated,
    coalesce(sum(split_total_amount) FILTER (s.d IS NULL), 0) AS missing_amount
FROM current_lines l
JOIN current_orders c ON l.order_id = c.id
LEFT JOIN standing_pairs s ON s.d.id = l.id
GROUP BY c.create_date
