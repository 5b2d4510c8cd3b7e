WITH RECURSIVE links AS (
    SELECT * FROM (
        SELECT DISTINCT mid, id FROM page_log JOIN user_info ON user_id = CAST(id AS VARCHAR) WHERE mid IS NOT NULL
    )
    QUALIFY count(*) OVER (PARTITION BY mid) <= 20
), reachable (id, other) AS (
    SELECT id, id FROM links
    UNION
    SELECT b.id, r.other
    FROM reachable r JOIN links a ON a.id = r.id JOIN links b ON b.mid = a.mid AND b.id > r.other
), nodes AS (
    SELECT DISTINCT unnest(['device', 'user']) AS node_type, unnest([mid, CAST(id AS VARCHAR)]) AS node_id, identity_id
    FROM links JOIN (SELECT id, min(other) AS identity_id FROM reachable GROUP BY id) USING (id)
)
SELECT *, count(*) FILTER (node_type = 'device') OVER (PARTITION BY identity_id) AS devices,
    count(*) FILTER (node_type = 'user') OVER (PARTITION BY identity_id) AS users
FROM nodes
