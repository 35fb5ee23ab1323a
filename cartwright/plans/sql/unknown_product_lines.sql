-- Cart lines naming items missing from the catalog, per missing item id.
WITH l AS (SELECT id, unnest(products) AS x FROM (SELECT DISTINCT * FROM carts))
SELECT x.productId AS product_id, count(*) AS line_count, count(DISTINCT id) AS cart_count,
       CAST(sum(x.quantity) AS BIGINT) AS total_quantity
FROM l WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.id = l.x.productId)
GROUP BY 1
