-- The dashboard's labels for the ages under 20, 20 to 29, and 30 and over.
SELECT * FROM (VALUES (1, '20岁以下'), (2, '20到29岁'), (3, '30岁以上')) AS bands (band, name)
