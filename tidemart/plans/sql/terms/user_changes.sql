-- Inserts, updates and deletes of users.
SELECT *, field['gender'] AS gender, field['birthday'] AS birthday
FROM change_events
WHERE table_name = 'user_info' AND op IS NOT NULL AND id IS NOT NULL
