-- Order lines as they were last sent.
SELECT * FROM order_detail QUALIFY row_number() OVER (PARTITION BY id ORDER BY msg_offset DESC) = 1
