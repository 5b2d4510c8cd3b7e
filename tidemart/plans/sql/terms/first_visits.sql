-- Per device and day, the entry view that arrived first.
SELECT * FROM entry_views QUALIFY row_number() OVER (PARTITION BY dt, mid ORDER BY msg_offset) = 1
