-- Inserts, updates and deletes of orders.
SELECT *, ids['user_id'] AS user_id, field['order_status'] AS order_status
FROM change_events
WHERE table_name = 'order_info' AND op IS NOT NULL AND id IS NOT NULL
