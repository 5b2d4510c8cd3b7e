-- Each page message once, with what is wrong with its time, if anything.
SELECT DISTINCT *,
    CASE
        WHEN mid IS NULL OR ts IS NULL THEN 'invalid'
        WHEN ts * 1000 - arrival_us > 600000000 THEN 'early'
        WHEN arrival_us - ts * 1000 > 86400000000 THEN 'late'
    END AS fault
FROM page_rows
