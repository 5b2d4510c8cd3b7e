-- Usable page rows without their repeats and resends.
SELECT * FROM page_rows
WHERE mid IS NOT NULL AND ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY mid, ts, page_id ORDER BY msg_offset) = 1
