-- The three best-selling items by units within each category.
WITH c AS (SELECT DISTINCT * FROM carts),
l AS (SELECT unnest(products) AS x FROM c),
u AS (SELECT x.productId AS pid, CAST(sum(x.quantity) AS BIGINT) AS units FROM l GROUP BY 1),
pc AS (SELECT DISTINCT id, category FROM products),
r AS (
    SELECT pc.category, u.pid, u.units,
           row_number() OVER (PARTITION BY pc.category ORDER BY u.units DESC NULLS LAST, u.pid ASC) AS rank
    FROM u JOIN pc ON pc.id = u.pid
)
SELECT category, CAST(rank AS INTEGER) AS rank, pid AS product_id, units FROM r WHERE rank <= 3
