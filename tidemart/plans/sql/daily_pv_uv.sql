SELECT dt, count(*) AS page_views, count(DISTINCT mid) AS visitors, count(DISTINCT user_id) AS users,
    try_cast(sum(greatest(during_time, 0)) AS BIGINT) AS dwell_ms
FROM distinct_views
GROUP BY dt
