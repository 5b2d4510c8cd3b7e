SELECT kind, 'DWD_' || upper(table_name) || '_' || op || '_1018' AS target, msg_offset, op, row_id,
    doc ->> '$.data' AS data
FROM routed_changes
WHERE kind = 'fact'
UNION ALL
SELECT kind, 'DIM:' || upper(table_name) || ':' || row_id AS target, msg_offset, op, row_id, doc ->> '$.data'
FROM routed_changes
WHERE kind = 'dim' AND row_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY target ORDER BY msg_offset DESC) = 1
