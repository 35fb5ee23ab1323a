-- Mean cart value and mean units per line-count bucket.
WITH c AS (SELECT *, row_number() OVER () AS rk FROM (SELECT DISTINCT * FROM carts)),
p AS (SELECT DISTINCT * FROM products),
b AS (
    SELECT rk, CASE WHEN len(products) = 1 THEN '1 item' WHEN len(products) = 2 THEN '2 items'
                    WHEN len(products) = 3 THEN '3 items' WHEN len(products) IN (4, 5) THEN '4-5 items'
                    ELSE '6+ items' END AS cart_size
    FROM c
),
l AS (SELECT rk, unnest(products) AS x FROM c),
u AS (SELECT rk, coalesce(sum(x.quantity), 0) AS units FROM l GROUP BY rk),
r AS (SELECT l.rk, sum(l.x.quantity * CAST(round(p.price * 10000) AS HUGEINT)) AS ru FROM l JOIN p ON p.id = l.x.productId GROUP BY l.rk),
v AS (SELECT b.cart_size, coalesce(r.ru, 0) AS ru, coalesce(u.units, 0) AS units FROM b LEFT JOIN r USING (rk) LEFT JOIN u USING (rk))
SELECT cart_size, count(*) AS cart_count,
       sign(sum(ru)) * ((200 * abs(sum(ru)) + count(*) * 10000) // (2 * count(*) * 10000)) / 100.0 AS avg_cart_value,
       ((200 * sum(units) + count(*)) // (2 * count(*))) / 100.0 AS avg_units
FROM v GROUP BY cart_size
