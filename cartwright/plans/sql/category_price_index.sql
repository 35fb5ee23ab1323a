-- Mean catalog price of the units sold per category and month.
WITH c AS (SELECT DISTINCT * FROM carts),
p AS (SELECT DISTINCT * FROM products),
l AS (SELECT date_trunc('month', TRY_CAST(substr(date, 1, 10) AS DATE)) AS month, unnest(products) AS x FROM c)
SELECT p.category, CAST(l.month AS DATE) AS month, CAST(sum(l.x.quantity) AS BIGINT) AS units,
       sum(l.x.quantity * p.price) / sum(l.x.quantity) AS mean_price
FROM l JOIN p ON p.id = l.x.productId
WHERE l.month IS NOT NULL AND p.price IS NOT NULL AND l.x.quantity > 0
GROUP BY 1, 2
