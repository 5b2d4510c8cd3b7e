SELECT days,
    CAST(row_number() OVER (PARTITION BY days ORDER BY count(DISTINCT order_id) DESC, spu_id) AS INT) AS position,
    spu_id, spu_name, count(DISTINCT order_id) AS order_count, CAST(sum(coalesce(sku_num, 0)) AS BIGINT) AS units,
    sum(paid) AS amount
FROM period_lines JOIN (SELECT spu_id, min(spu_name) AS spu_name FROM sku_info GROUP BY spu_id) USING (spu_id)
GROUP BY days, spu_id, spu_name
QUALIFY position <= 7
