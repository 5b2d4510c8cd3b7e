SELECT 'order' AS side, id, id AS order_id,
    if(EXISTS (SELECT * FROM order_detail d WHERE d.order_id = c.id), 'too_late', 'no_partner') AS reason,
    total_amount AS amount
FROM current_orders c
WHERE id NOT IN (SELECT o.id FROM timely_pairs)
UNION ALL
SELECT 'detail', id, order_id,
    if(id IN (SELECT d.id FROM order_detail d JOIN order_info o ON o.id = d.order_id), 'too_late', 'no_partner'),
    split_total_amount
FROM current_lines
WHERE id NOT IN (SELECT d.id FROM timely_pairs)
