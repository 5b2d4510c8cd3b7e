WITH occurrences AS (
    SELECT detail_id, create_date, term, len(tokens) AS size, len([t FOR t IN tokens IF t = term]) AS f
    FROM (SELECT *, unnest(['zuvano', '手', '机']) AS term FROM sold_lines)
    WHERE create_date IS NOT NULL AND len(tokens) > 0
), weighed AS (
    SELECT *, count(*) OVER day AS lines, count(*) FILTER (f > 0) OVER day AS n, avg(size) OVER day AS mean_size
    FROM occurrences
    WINDOW day AS (PARTITION BY create_date, term)
)
SELECT detail_id, create_date,
    sum(ln(1 + (lines - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * size / mean_size))) AS score
FROM weighed
GROUP BY ALL
HAVING min(f) > 0
