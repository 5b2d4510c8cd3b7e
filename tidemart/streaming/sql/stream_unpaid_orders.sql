WITH timely AS (
    SELECT * FROM order_changes WHERE arrival_us - CAST(ts AS HUGEINT) * 1000000 BETWEEN -600000000 AND 86400000000
), placed AS (
    SELECT id AS order_id, user_id, ts AS created_ts, ts + 1800 AS deadline_ts
    FROM timely
    WHERE change_type = 'insert'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY ts, msg_offset) = 1
)
SELECT *, if((SELECT max(epoch_us(arrived_at)) FROM db_changes) > deadline_ts * 1000000, 'overdue', 'waiting') AS state
FROM placed
WHERE NOT EXISTS (
    SELECT * FROM timely
    WHERE id = order_id AND ts <= deadline_ts AND (op = 'D' OR op = 'U' AND order_status IN ('paid', 'cancelled'))
)
