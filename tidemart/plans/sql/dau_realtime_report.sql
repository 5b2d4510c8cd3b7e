SELECT series, hours.hr, count(mid) AS devices
FROM (VALUES ('dauTd', '2025-02-28'), ('dauYd', '2025-02-27')) AS shown (series, day)
JOIN hours ON true
LEFT JOIN first_visits v ON v.dt = day AND v.hr = hours.hr
GROUP BY ALL
UNION ALL
SELECT 'dauTotal', 'all', count(*) FROM first_visits WHERE dt = '2025-02-28'
