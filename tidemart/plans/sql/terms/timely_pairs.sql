-- Every line message (d) with every message of its order (o) that arrived within 24 hours of it.
SELECT d, o
FROM order_detail d JOIN order_rows o ON d.order_id = o.id
WHERE abs(epoch_us(d.arrived_at) - o.arrival_us) <= 86400000000
