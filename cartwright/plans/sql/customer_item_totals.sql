-- Orders and cart lines for every customer with carts.
WITH c AS (SELECT DISTINCT * FROM carts),
u AS (SELECT DISTINCT * FROM users)
SELECT c.userId AS userid, u.name.firstname || ' ' || u.name.lastname AS customer_name,
       count(*) AS total_orders,
       CAST(sum(CASE WHEN c.products IS NULL THEN NULL ELSE len(c.products) END) AS BIGINT) AS total_items_purchased
FROM c JOIN u ON u.id = c.userId
GROUP BY 1, 2
ORDER BY total_items_purchased DESC NULLS LAST, userid ASC, customer_name ASC NULLS LAST
