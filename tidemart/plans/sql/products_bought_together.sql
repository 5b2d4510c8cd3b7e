WITH singles AS (
    SELECT sku_id, count(*) AS baskets FROM basket_items GROUP BY sku_id
), pairs AS (
    SELECT a.sku_id, b.sku_id AS other_sku_id, count(*) AS together
    FROM basket_items a JOIN basket_items b ON a.order_id = b.order_id AND a.sku_id <> b.sku_id
    GROUP BY ALL
    HAVING count(*) >= 2
)
SELECT p.sku_id,
    CAST(row_number() OVER (PARTITION BY p.sku_id ORDER BY together DESC, other_sku_id) AS INT) AS position,
    other_sku_id, together, together / own.baskets AS confidence,
    confidence / (other.baskets / (SELECT count(DISTINCT order_id) FROM basket_items)) AS lift
FROM pairs p JOIN singles own ON own.sku_id = p.sku_id JOIN singles other ON other.sku_id = p.other_sku_id
QUALIFY position <= 5
