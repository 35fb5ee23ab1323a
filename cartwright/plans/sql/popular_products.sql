-- The fifteen catalog items found in the most carts.
WITH c AS (SELECT DISTINCT * FROM carts),
p AS (SELECT DISTINCT * FROM products),
l AS (SELECT id AS cart_id, userId AS userid, unnest(products) AS x FROM c),
j AS (
    SELECT l.cart_id, l.userid, l.x.productId AS product_id, l.x.quantity AS quantity, p.title, p.category, p.price
    FROM l JOIN p ON p.id = l.x.productId
)
SELECT product_id, title, category, price,
       count(DISTINCT cart_id) AS times_in_cart,
       CAST(sum(quantity) AS BIGINT) AS total_quantity,
       count(DISTINCT userid) AS unique_customers
FROM j
GROUP BY product_id, title, category, price
ORDER BY times_in_cart DESC, total_quantity DESC NULLS LAST, product_id ASC, price ASC NULLS LAST, title ASC NULLS LAST
LIMIT 15
