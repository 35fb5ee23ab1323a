-- Per city: customers, buyers, carts, revenue and revenue per customer.
WITH u AS (
    SELECT DISTINCT id AS userId, address.city AS city FROM (SELECT DISTINCT * FROM users) WHERE address.city IS NOT NULL
),
c AS (SELECT DISTINCT * FROM carts),
p AS (SELECT DISTINCT * FROM products),
cid AS (SELECT DISTINCT userId, id FROM c WHERE userId IS NOT NULL),
l AS (SELECT userId, id, unnest(products) AS x FROM c WHERE userId IS NOT NULL),
cv AS (
    SELECT l.userId, l.id, sum(l.x.quantity * CAST(round(p.price * 10000) AS HUGEINT)) AS ru
    FROM l JOIN p ON p.id = l.x.productId GROUP BY 1, 2
),
pc AS (SELECT DISTINCT u.city, cid.userId, cid.id, cv.ru FROM u JOIN cid USING (userId) LEFT JOIN cv USING (userId, id)),
cust AS (SELECT city, count(DISTINCT userId) AS customers FROM u GROUP BY city),
b AS (SELECT city, count(DISTINCT userId) AS buyers, count(DISTINCT id) AS carts FROM pc GROUP BY city),
rv AS (SELECT city, sum(ru) AS ru FROM pc GROUP BY city)
SELECT cust.city AS address_city, customers, coalesce(buyers, 0) AS buyers, coalesce(carts, 0) AS carts,
       sign(ru) * ((2 * abs(ru) + 100) // 200) / 100.0 AS revenue,
       sign(ru) * ((200 * abs(ru) + customers * 10000) // (2 * customers * 10000)) / 100.0 AS revenue_per_customer
FROM cust LEFT JOIN b USING (city) LEFT JOIN rv USING (city)
