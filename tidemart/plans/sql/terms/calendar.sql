-- The days that the stored tables cover.
SELECT DATE '2025-01-25' + CAST(range AS INT) AS day FROM range(35)
