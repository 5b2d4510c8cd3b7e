WITH RECURSIVE size AS (
    SELECT count(DISTINCT order_id) AS n FROM basket_items
), held (order_id, items) AS (
    SELECT order_id, [sku_id] FROM basket_items
    UNION ALL
    SELECT order_id, list_append(items, sku_id) AS grown
    FROM held JOIN basket_items USING (order_id) JOIN size ON true
    WHERE len(items) < 4 AND sku_id > items[-1]
    QUALIFY count(*) OVER (PARTITION BY grown) >= greatest(2, n / 2000)
)
SELECT array_to_string(items, ',') AS sku_ids, CAST(len(items) AS INT) AS set_size, count(*) AS baskets,
    count(*) / n AS support
FROM held JOIN size ON len(items) > 1
GROUP BY items, n
