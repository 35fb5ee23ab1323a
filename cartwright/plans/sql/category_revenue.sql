-- Revenue, carts and units per category with each category's exact rounded revenue share.
WITH c AS (SELECT DISTINCT * FROM carts),
p AS (SELECT DISTINCT * FROM products),
l AS (SELECT id, unnest(products) AS x FROM c),
j AS (
    SELECT l.id, p.category, l.x.quantity AS q, l.x.quantity * CAST(round(p.price * 10000) AS HUGEINT) AS ru
    FROM l JOIN p ON p.id = l.x.productId
),
g AS (SELECT category, count(DISTINCT id) AS carts, CAST(sum(q) AS BIGINT) AS units, sum(ru) AS ru FROM j GROUP BY category),
t AS (SELECT sum(ru) AS total FROM g)
SELECT category, carts, units,
       sign(ru) * ((2 * abs(ru) + 100) // 200) / 100.0 AS revenue,
       CASE WHEN total <> 0 THEN sign(ru) * sign(total) * ((20000 * abs(ru) + abs(total)) // (2 * abs(total))) / 100.0 END
           AS share_pct
FROM g, t
