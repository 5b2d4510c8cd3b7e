SELECT CAST(day AS VARCHAR) AS dt,
    count(*) FILTER (idle = 0) AS dau, count(*) FILTER (idle < 7) AS wau, count(*) FILTER (idle < 30) AS mau,
    count(*) FILTER (idle = 0 AND away IS NULL) AS first_seen,
    count(*) FILTER (idle = 0 AND away > 7) AS came_back,
    count(*) FILTER (idle = 7) AS lapsed
FROM (
    SELECT c.day, mid, min(c.day - a.day) AS idle, min(nullif(c.day - a.day, 0)) AS away
    FROM calendar c LEFT JOIN active_days a ON a.day <= c.day
    GROUP BY ALL
)
GROUP BY day
