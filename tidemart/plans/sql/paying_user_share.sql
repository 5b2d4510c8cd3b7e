WITH active AS (
    SELECT days, id, if(EXISTS (
        SELECT * FROM current_orders o WHERE o.user_id = v.id AND create_date BETWEEN first_day AND last_day
    ), 'paying', 'not_paying') AS user_type
    FROM (
        SELECT DISTINCT periods.*, id
        FROM page_rows JOIN periods ON dt BETWEEN first_day AND last_day
        JOIN user_info ON user_id = CAST(id AS VARCHAR)
    ) v
)
SELECT days, user_type, count(id) AS users, count(id) / nullif(sum(count(id)) OVER (PARTITION BY days), 0) AS share
FROM (SELECT days, unnest(['paying', 'not_paying']) AS user_type FROM periods)
LEFT JOIN active USING (days, user_type)
GROUP BY days, user_type
