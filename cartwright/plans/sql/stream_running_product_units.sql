-- Final state of the running item totals over distinct cart rows.
WITH l AS (SELECT id, unnest(products) AS x FROM (SELECT DISTINCT * FROM carts))
SELECT x.productId AS product_id, CAST(sum(x.quantity) AS BIGINT) AS units, count(DISTINCT id) AS carts
FROM l WHERE x.productId IS NOT NULL GROUP BY 1
