-- The twenty-five customers with the highest lifetime value at current prices.
WITH c AS (SELECT *, row_number() OVER () AS rk FROM (SELECT DISTINCT * FROM carts)),
u AS (SELECT DISTINCT * FROM users),
p AS (SELECT DISTINCT * FROM products),
l AS (SELECT rk, unnest(products) AS x FROM c),
cr AS (
    SELECT l.rk, sum(l.x.quantity * CAST(round(p.price * 10000) AS HUGEINT)) AS ru
    FROM l JOIN p ON p.id = l.x.productId GROUP BY l.rk
),
j AS (
    SELECT c.userId AS userid, u.name.firstname || ' ' || u.name.lastname AS customer_name,
           u.address.city AS address_city,
           CASE WHEN c.products IS NULL THEN NULL ELSE len(c.products) END AS n, cr.ru
    FROM c JOIN u ON u.id = c.userId LEFT JOIN cr ON cr.rk = c.rk
),
g AS (
    SELECT userid, customer_name, address_city, count(*) AS total_orders, CAST(sum(n) AS BIGINT) AS items,
           sum(ru) AS revenue
    FROM j GROUP BY userid, customer_name, address_city
)
SELECT userid, customer_name, address_city, total_orders, items AS total_items_purchased,
       sign(revenue) * ((2 * abs(revenue) + 100) // 200) / 100.0 AS lifetime_value,
       sign(revenue) * ((200 * abs(revenue) + total_orders * 10000) // (2 * total_orders * 10000)) / 100.0
           AS avg_order_value,
       ((200 * items + total_orders) // (2 * total_orders)) / 100.0 AS avg_items_per_order
FROM g
WHERE revenue > 0
ORDER BY lifetime_value DESC, userid ASC, customer_name ASC NULLS LAST, address_city ASC NULLS LAST
LIMIT 25
