SELECT create_date, province_id, name AS province_name, count(*) AS order_count,
    CAST(sum(CAST(round(coalesce(total_amount, 0) * 100) AS BIGINT)) AS BIGINT) AS amount_cents
FROM current_orders LEFT JOIN base_province p ON province_id = p.id
GROUP BY ALL
