SELECT DISTINCT msg_offset, mid, is_new,
    if(is_new = '1' AND dt = min(dt) OVER (PARTITION BY mid), '1', '0') AS is_new_fixed,
    min(dt) OVER (PARTITION BY mid) AS first_dt
FROM page_rows
WHERE mid IS NOT NULL AND ts IS NOT NULL
