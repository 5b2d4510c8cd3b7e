-- Page rows with their day and hour; a time outside the years 1970 to 9999 is missing.
SELECT *, strftime(epoch_ms(ts), '%Y-%m-%d') AS dt, strftime(epoch_ms(ts), '%H') AS hr,
    epoch_us(arrived_at) AS arrival_us
FROM (SELECT * REPLACE (CASE WHEN ts BETWEEN 0 AND 253402300799999 THEN ts END AS ts) FROM page_log)
