-- Lines of each cart's last landed version, with -1 for unknown customers and items.
WITH c AS (
    SELECT *, rank() OVER (PARTITION BY id ORDER BY fetched_at DESC, __v DESC NULLS LAST) AS r
    FROM (SELECT DISTINCT * FROM carts)
),
l AS (
    SELECT id, userId, TRY_CAST(substr(date, 1, 10) AS DATE) AS day, unnest(products) AS x,
           generate_subscripts(products, 1) AS line_no
    FROM c WHERE r = 1
)
SELECT id AS cart_id, CAST(line_no AS INTEGER) AS line_no, day AS cart_date,
       CASE WHEN userId IN (SELECT id FROM users) THEN userId ELSE -1 END AS customer_key,
       CASE WHEN x.productId IN (SELECT id FROM products) THEN x.productId ELSE -1 END AS product_key,
       x.quantity AS quantity
FROM l
