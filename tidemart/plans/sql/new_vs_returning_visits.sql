SELECT days, if(is_new = '1', 'new', 'old') AS visitor_type, count(*) AS sessions,
    CAST(sum(views) AS BIGINT) AS page_views, count(DISTINCT mid) AS visitors,
    100 * count(*) FILTER (views = 1) / count(*) AS bounce_pct, avg(dwell_ms) / 1000 AS avg_seconds,
    avg(views) AS avg_pages
FROM visits JOIN periods ON dt BETWEEN first_day AND last_day
GROUP BY ALL
