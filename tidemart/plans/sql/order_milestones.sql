SELECT id AS order_id,
    min(ts) FILTER (op = 'I') AS created_ts,
    min(ts) FILTER (op = 'U' AND order_status = 'paid') AS paid_ts,
    min(ts) FILTER (op = 'U' AND order_status = 'shipped') AS shipped_ts,
    min(ts) FILTER (op = 'U' AND order_status = 'finished') AS finished_ts,
    min(ts) FILTER (op = 'U' AND order_status = 'cancelled') AS cancelled_ts,
    min(ts) FILTER (op = 'U' AND order_status = 'refunded') AS refunded_ts,
    paid_ts - created_ts AS pay_seconds,
    shipped_ts - paid_ts AS ship_seconds
FROM order_changes
WHERE change_type IN ('insert', 'update') AND ts IS NOT NULL
GROUP BY id
