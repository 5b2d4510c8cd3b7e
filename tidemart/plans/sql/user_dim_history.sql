WITH states AS (
    SELECT id, NULL AS ts, {gender: gender, birthday: birthday, deleted: false} AS state FROM user_info
    UNION ALL
    SELECT id, ts, arg_max({gender: gender, birthday: birthday, deleted: op = 'D'}, msg_offset)
    FROM user_changes
    WHERE ts IS NOT NULL
    GROUP BY id, ts
), versions AS (
    SELECT * FROM states QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY id ORDER BY ts NULLS FIRST)
)
SELECT id, CAST(row_number() OVER history AS INT) AS version, state.*, ts AS valid_from,
    lead(ts) OVER history AS valid_to
FROM versions
WINDOW history AS (PARTITION BY id ORDER BY ts NULLS FIRST)
