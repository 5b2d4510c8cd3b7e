SELECT ts - ts % 600000 AS window_start, channel, count(*) AS page_views, count(DISTINCT mid) AS visitors,
    count(*) FILTER (last_page_id IS NULL) AS entries
FROM clean_views
GROUP BY ALL
