SELECT
    CASE
        WHEN doc IS NULL THEN 'unreadable'
        WHEN op IS NULL THEN 'ignored_type'
        WHEN kinds IS NULL THEN 'unlisted_table'
        WHEN NOT has_data THEN 'no_data'
        WHEN 'dim' IN kinds AND row_id IS NULL THEN 'no_id'
        ELSE 'routed'
    END AS outcome,
    table_name, change_type, count(*) AS messages, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset
FROM change_events
LEFT JOIN (
    SELECT table_name, list(kind) AS kinds FROM table_routes WHERE kind IN ('fact', 'dim') GROUP BY ALL
) USING (table_name)
GROUP BY ALL
