SELECT days, channel, count(*) AS sessions, CAST(sum(views) AS BIGINT) AS page_views,
    count(*) FILTER (views = 1) AS bounces, 100 * bounces / sessions AS bounce_pct
FROM visits JOIN periods ON dt BETWEEN first_day AND last_day
GROUP BY days, channel
