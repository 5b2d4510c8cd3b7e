WITH RECURSIVE stages (stage, page_id) AS (
    VALUES (1, 'home'), (2, 'detail'), (3, 'cart'), (4, 'checkout'), (5, 'payment')
), seen AS (
    SELECT days, stage, user_id, ts
    FROM page_rows JOIN stages USING (page_id) JOIN periods ON dt BETWEEN first_day AND last_day
    WHERE user_id IS NOT NULL
), reached AS (
    SELECT days, stage, user_id, min(ts) AS ts FROM seen WHERE stage = 1 GROUP BY ALL
    UNION ALL
    SELECT s.days, s.stage, s.user_id, min(s.ts)
    FROM reached r JOIN seen s ON s.days = r.days AND s.user_id = r.user_id AND s.stage = r.stage + 1 AND s.ts > r.ts
    GROUP BY ALL
), counts AS (
    SELECT days, stage, page_id,
        (SELECT count(*) FROM reached r WHERE r.days = p.days AND r.stage = s.stage) AS users,
        (SELECT count(DISTINCT user_id) FROM seen v WHERE v.days = p.days AND v.stage = s.stage) AS viewers
    FROM periods p JOIN stages s ON true
)
SELECT *, users / nullif(lag(users) OVER (PARTITION BY days ORDER BY stage), 0) AS rate FROM counts
