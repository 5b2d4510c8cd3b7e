SELECT mid, dt, max(burst) AS peak_burst, first(ts ORDER BY burst DESC, ts) AS peak_ts, count(*) AS views,
    count(DISTINCT user_id) AS users
FROM (
    SELECT *, count(*) OVER (PARTITION BY mid ORDER BY ts RANGE 59999 PRECEDING) AS burst FROM distinct_views
)
GROUP BY mid, dt
HAVING max(burst) >= 60
