SELECT dt, hr, count(*) AS devices, count(*) FILTER (is_new = '1') AS new_devices,
    count(*) FILTER (user_id IS NULL) AS guests
FROM first_visits
GROUP BY dt, hr
