SELECT window_start,
    CAST(row_number() OVER (PARTITION BY window_start ORDER BY count(DISTINCT mid) DESC, page_item) AS INT) AS position,
    page_item, count(DISTINCT mid) AS visitors
FROM (
    SELECT *, ts - ts % 900000 - 900000 * unnest([0, 1, 2, 3]) AS window_start
    FROM judged_pages
    WHERE fault IS NULL AND page_id = 'detail' AND page_item IS NOT NULL
)
GROUP BY window_start, page_item
QUALIFY position <= 5
