WITH placed AS (
    SELECT id AS order_id, user_id, ts
    FROM order_changes
    WHERE change_type = 'insert' AND ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY msg_offset) = 1
), states AS (
    SELECT id, ts, arg_max({gender: gender, birthday: birthday}, msg_offset) AS state
    FROM user_changes
    WHERE ts IS NOT NULL
    GROUP BY id, ts
), buyers AS (
    SELECT o.*, coalesce(s.state, {gender: u.gender, birthday: u.birthday}) AS buyer,
        CASE WHEN s.id IS NOT NULL THEN 'change' WHEN u.id IS NOT NULL THEN 'stored' ELSE 'missing' END AS origin
    FROM placed o
    LEFT JOIN states s ON s.id = o.user_id AND s.ts <= o.ts
    LEFT JOIN user_info u ON u.id = o.user_id
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY s.ts DESC) = 1
)
SELECT order_id, user_id, buyer.*, origin, coalesce(last_ts > ts AND last_state IS DISTINCT FROM buyer, false) AS stale
FROM buyers
LEFT JOIN (SELECT id, max(ts) AS last_ts, arg_max(state, ts) AS last_state FROM states GROUP BY id) ON id = user_id
