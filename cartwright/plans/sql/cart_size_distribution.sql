-- Carts per line-count bucket with exact rounded percentage of all carts.
WITH c AS (SELECT CASE WHEN products IS NULL THEN NULL ELSE len(products) END AS n FROM (SELECT DISTINCT * FROM carts)),
l AS (
    SELECT n, CASE WHEN n = 1 THEN '1 item' WHEN n = 2 THEN '2 items' WHEN n = 3 THEN '3 items'
                   WHEN n IN (4, 5) THEN '4-5 items' ELSE '6+ items' END AS cart_size
    FROM c
),
g AS (SELECT cart_size, count(*) AS cart_count, min(n) AS floor_n FROM l GROUP BY cart_size),
t AS (SELECT count(*) AS total FROM c)
SELECT cart_size, cart_count, ((20000 * cart_count + total) // (2 * total)) / 100.0 AS percentage
FROM g, t ORDER BY floor_n ASC NULLS LAST
