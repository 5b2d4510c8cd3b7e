SELECT order_id, lines,
    CAST(round(coalesce(total_amount, 0) * 100) AS BIGINT) AS total_cents,
    CAST(line_cents + round(coalesce(feight_fee, 0) * 100) - round(coalesce(feight_fee_reduce, 0) * 100) AS BIGINT)
        AS expected_cents,
    total_cents - expected_cents AS difference_cents
FROM current_orders
JOIN (
    SELECT order_id, count(*) AS lines, sum(round(coalesce(split_total_amount, 0) * 100)) AS line_cents
    FROM current_lines
    GROUP BY order_id
) ON order_id = id
WHERE difference_cents <> 0
