WITH curves AS (
    SELECT dt, hr, count(mid) AS devices,
        CAST(sum(count(mid)) OVER (PARTITION BY dt ORDER BY hr) AS BIGINT) AS devices_so_far
    FROM (SELECT DISTINCT dt FROM first_visits)
    JOIN hours ON true
    LEFT JOIN first_visits USING (dt, hr)
    GROUP BY dt, hr
)
SELECT today.*, coalesce(before.devices, 0) AS yesterday_devices,
    coalesce(before.devices_so_far, 0) AS yesterday_so_far
FROM curves today
LEFT JOIN curves before ON CAST(before.dt AS DATE) + 1 = CAST(today.dt AS DATE) AND before.hr = today.hr
