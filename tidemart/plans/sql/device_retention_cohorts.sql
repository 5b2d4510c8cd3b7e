SELECT CAST(cohort AS VARCHAR) AS cohort_dt, CAST(c.day - cohort AS INT) AS day_no, count(*) AS cohort_size,
    count(a.mid) AS retained, count(a.mid) / count(*) AS rate
FROM (SELECT mid, min(day) AS cohort FROM active_days GROUP BY mid) d
JOIN calendar c ON c.day >= cohort
LEFT JOIN active_days a ON a.mid = d.mid AND a.day = c.day
GROUP BY cohort, c.day
