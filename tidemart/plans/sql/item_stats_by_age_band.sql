SELECT name, sum(CASE WHEN ages.band = age_bands.band THEN amount ELSE 0 END) AS value
FROM (
    SELECT band, sum(paid) AS amount
    FROM keyword_hits
    WHERE create_date = '2025-02-28' AND age IS NOT NULL
    GROUP BY age, band
    ORDER BY count(*) DESC, age
    LIMIT 100
) AS ages
JOIN age_bands ON true
GROUP BY name
