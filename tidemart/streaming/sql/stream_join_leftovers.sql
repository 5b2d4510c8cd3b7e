SELECT side, msg_offset, id, order_id,
    if(
        (SELECT max(epoch_us(arrived_at)) FROM order_info) - arrival > 86400000000
        AND (SELECT max(epoch_us(arrived_at)) FROM order_detail) - arrival > 86400000000,
        'expired', 'waiting'
    ) AS state
FROM (
    SELECT 'order' AS side, msg_offset, id, id AS order_id, epoch_us(arrived_at) AS arrival
    FROM order_info
    WHERE msg_offset NOT IN (SELECT o.msg_offset FROM timely_pairs)
    UNION
    SELECT 'detail', msg_offset, id, order_id, epoch_us(arrived_at)
    FROM order_detail
    WHERE msg_offset NOT IN (SELECT d.msg_offset FROM timely_pairs)
)
