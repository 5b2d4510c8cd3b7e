-- Orders as they were last sent.
SELECT * FROM order_rows QUALIFY row_number() OVER (PARTITION BY id ORDER BY msg_offset DESC) = 1
