SELECT gender, CASE gender WHEN 'F' THEN '女' WHEN 'M' THEN '男' ELSE gender END AS name, sum(paid) AS value
FROM keyword_hits
WHERE create_date = '2025-02-28' AND gender IS NOT NULL
GROUP BY gender
ORDER BY count(*) DESC, gender
LIMIT 100
