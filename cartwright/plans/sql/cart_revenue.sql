-- The twenty carts of known customers with the highest value; line values rounded to cents first.
WITH c AS (SELECT DISTINCT * FROM carts),
u AS (SELECT DISTINCT * FROM users),
p AS (SELECT DISTINCT * FROM products),
l AS (SELECT id, userId, TRY_CAST(substr(date, 1, 10) AS DATE) AS cart_date, unnest(products) AS x FROM c),
j AS (
    SELECT l.id AS cart_id, u.name.firstname || ' ' || u.name.lastname AS customer_name, l.cart_date,
           l.x.productId AS pid, l.x.quantity AS q, l.x.quantity * CAST(round(p.price * 10000) AS HUGEINT) AS vu
    FROM l JOIN u ON u.id = l.userId JOIN p ON p.id = l.x.productId
)
SELECT cart_id, customer_name, cart_date,
       count(DISTINCT pid) AS unique_products,
       CAST(sum(q) AS BIGINT) AS total_items,
       sum(sign(vu) * ((2 * abs(vu) + 100) // 200)) / 100.0 AS cart_value
FROM j
GROUP BY cart_id, customer_name, cart_date
ORDER BY cart_value DESC NULLS LAST, cart_id ASC, customer_name ASC NULLS LAST, cart_date ASC NULLS LAST
LIMIT 20
