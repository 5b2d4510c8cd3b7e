-- Each view with the number of its device's visit.
SELECT *, CAST(sum(opens) OVER (PARTITION BY mid ORDER BY ts, msg_offset) AS BIGINT) AS session_no
FROM (
    SELECT *, CAST(
        last_page_id IS NULL
        OR coalesce(ts - lag(ts) OVER (PARTITION BY mid ORDER BY ts, msg_offset) > 1800000, true) AS INT
    ) AS opens
    FROM distinct_views
)
