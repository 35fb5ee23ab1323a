-- The twenty customers with the most cart lines.
WITH c AS (SELECT DISTINCT * FROM carts),
u AS (SELECT DISTINCT * FROM users),
j AS (
    SELECT c.userId AS userid, u.name.firstname || ' ' || u.name.lastname AS customer_name,
           u.address.city AS address_city,
           CASE WHEN c.products IS NULL THEN NULL ELSE len(c.products) END AS n,
           TRY_CAST(substr(c.date, 1, 10) AS DATE) AS d
    FROM c JOIN u ON u.id = c.userId
),
g AS (
    SELECT userid, customer_name, address_city, count(*) AS total_carts, CAST(sum(n) AS BIGINT) AS total_items,
           count(DISTINCT d) AS shopping_days
    FROM j GROUP BY userid, customer_name, address_city
)
SELECT userid, customer_name, address_city, total_carts, total_items, shopping_days,
       ((200 * total_items + total_carts) // (2 * total_carts)) / 100.0 AS avg_items_per_cart,
       CASE WHEN shopping_days > 0 THEN ((200 * total_carts + shopping_days) // (2 * shopping_days)) / 100.0 END
           AS carts_per_day
FROM g
ORDER BY total_items DESC NULLS LAST, total_carts DESC NULLS LAST, userid ASC, customer_name ASC NULLS LAST,
         address_city ASC NULLS LAST
LIMIT 20
