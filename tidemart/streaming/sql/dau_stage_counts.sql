WITH counted AS (
    SELECT strftime(make_timestamp(arrival_us), '%Y-%m-%d %H') AS arrival_hour, count(*) AS firsts,
        count(*) FILTER (dt < strftime(make_timestamp(arrival_us), '%Y-%m-%d')) AS late
    FROM first_visits
    GROUP BY ALL
), arrivals AS (
    SELECT strftime(make_timestamp(arrival_us), '%Y-%m-%d %H') AS arrival_hour, count(*) AS rows_in,
        count(*) FILTER (last_page_id IS NULL) AS entry_rows,
        count(*) FILTER (last_page_id IS NULL AND (mid IS NULL OR ts IS NULL)) AS unusable_rows
    FROM page_rows
    GROUP BY ALL
)
SELECT arrivals.*, coalesce(firsts, 0) AS first_visits, coalesce(late, 0) AS late_first_visits
FROM arrivals LEFT JOIN counted USING (arrival_hour)
