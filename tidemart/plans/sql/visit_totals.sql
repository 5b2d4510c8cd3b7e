SELECT days, count(mid) AS page_views, count(DISTINCT mid) AS visitors,
    count(DISTINCT mid) FILTER (is_new = '1') AS new_visitors
FROM periods LEFT JOIN distinct_views ON dt BETWEEN first_day AND last_day
GROUP BY days
