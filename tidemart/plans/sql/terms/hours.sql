-- The hours of a day as two digits.
SELECT printf('%02d', range) AS hr FROM range(24)
