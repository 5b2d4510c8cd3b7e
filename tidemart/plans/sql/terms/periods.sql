-- The last 1, 7 and 30 days.
SELECT days, CAST(DATE '2025-02-28' - (days - 1) AS VARCHAR) AS first_day, '2025-02-28' AS last_day
FROM (VALUES (1), (7), (30)) AS lengths (days)
