-- Per line id, its timely pair of the newest line message and then the newest order message.
SELECT * FROM timely_pairs
QUALIFY row_number() OVER (PARTITION BY d.id ORDER BY d.msg_offset DESC, o.msg_offset DESC) = 1
