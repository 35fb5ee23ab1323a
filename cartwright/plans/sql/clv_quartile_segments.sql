-- Customers with positive value in four equal-count quartiles.
WITH c AS (SELECT DISTINCT * FROM carts),
p AS (SELECT DISTINCT * FROM products),
l AS (SELECT userId, unnest(products) AS x FROM c WHERE userId IS NOT NULL),
r AS (
    SELECT l.userId AS userid, sum(l.x.quantity * CAST(round(p.price * 10000) AS HUGEINT)) AS ru
    FROM l JOIN p ON p.id = l.x.productId GROUP BY 1
),
q AS (
    SELECT ru, CAST(floor(4 * (row_number() OVER (ORDER BY ru, userid) - 1) / count(*) OVER ()) + 1 AS INTEGER) AS quartile
    FROM r WHERE ru > 0
)
SELECT quartile, count(*) AS customers, min(ru) / 10000.0 AS min_value, max(ru) / 10000.0 AS max_value,
       sum(ru) / 10000.0 AS total_value, sum(ru) / count(*) / 10000.0 AS mean_value
FROM q GROUP BY quartile
