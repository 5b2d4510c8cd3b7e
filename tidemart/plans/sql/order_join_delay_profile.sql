SELECT create_date, if(gap < 0, 'detail', 'order') AS first_side,
    CASE
        WHEN abs(gap) <= 5000000 THEN '5s'
        WHEN abs(gap) <= 60000000 THEN '1m'
        WHEN abs(gap) <= 3600000000 THEN '1h'
        WHEN abs(gap) <= 86400000000 THEN '24h'
        ELSE 'over_24h'
    END AS bucket,
    count(*) AS lines, sum(coalesce(split_total_amount, 0)) AS amount, max(abs(gap)) // 1000 AS max_gap_ms
FROM (
    SELECT create_date, split_total_amount, epoch_us(d.arrived_at) - o.arrival_us AS gap
    FROM (SELECT * FROM order_detail QUALIFY row_number() OVER (PARTITION BY id ORDER BY msg_offset) = 1) d
    JOIN (SELECT * FROM order_rows QUALIFY row_number() OVER (PARTITION BY id ORDER BY msg_offset) = 1) o
        ON d.order_id = o.id
)
GROUP BY ALL
