WITH RECURSIVE members (topic, msg_offset, path, value) AS (
    SELECT topic, msg_offset, CAST(NULL AS VARCHAR), CAST(payload AS JSON)
    FROM (SELECT 'app_log' AS topic, * FROM app_log UNION ALL SELECT 'db_changes', * FROM db_changes)
    WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END
    UNION ALL
    SELECT topic, msg_offset,
        coalesce(coalesce(path || '.', '') || unnest(json_keys(value)), path || '[]'),
        unnest(if(json_type(value) = 'OBJECT', json_extract(value, '$.*'), json_extract(value, '$[*]')))
    FROM members
    WHERE json_type(value) IN ('OBJECT', 'ARRAY')
)
SELECT topic, path,
    CASE WHEN json_type(value) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE coalesce(lower(replace(json_type(value), 'VARCHAR', 'string')), 'null') END AS json_type,
    count(DISTINCT msg_offset) AS messages, min(msg_offset) AS first_offset
FROM members
WHERE path IS NOT NULL
GROUP BY ALL
