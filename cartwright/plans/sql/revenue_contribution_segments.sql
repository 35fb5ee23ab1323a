-- Customers ranked by revenue with cumulative share and A/B/C class.
WITH c AS (SELECT DISTINCT * FROM carts),
p AS (SELECT DISTINCT * FROM products),
l AS (SELECT userId, unnest(products) AS x FROM c WHERE userId IS NOT NULL),
r AS (
    SELECT l.userId AS userid, sum(l.x.quantity * CAST(round(p.price * 10000) AS HUGEINT)) AS ru
    FROM l JOIN p ON p.id = l.x.productId GROUP BY 1
),
k AS (
    SELECT userid, ru,
           row_number() OVER (ORDER BY ru DESC, userid) AS rank,
           sum(ru) OVER (ORDER BY ru DESC, userid ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
           sum(ru) OVER () AS total
    FROM r WHERE ru > 0
)
SELECT userid, ru / 10000.0 AS revenue, rank, cum / total AS cumulative_share,
       CASE WHEN (cum - ru) / total < 0.8 THEN 'A' WHEN (cum - ru) / total < 0.95 THEN 'B' ELSE 'C' END AS segment
FROM k
