-- Well-timed page rows without their resends.
SELECT * FROM judged_pages
WHERE fault IS NULL
QUALIFY row_number() OVER (PARTITION BY mid, ts, page_id ORDER BY msg_offset) = 1
