-- Order messages with their creation time, which is null if the text is invalid.
SELECT *, strftime(created, '%Y-%m-%d') AS create_date, strftime(created, '%H') AS create_hour,
    epoch_ms(created) AS create_ms, epoch_us(arrived_at) AS arrival_us
FROM (
    SELECT *,
        CASE WHEN create_time SIMILAR TO '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d' AND create_time >= '0001'
            THEN try_cast(create_time AS TIMESTAMP) END AS created
    FROM order_info
)
