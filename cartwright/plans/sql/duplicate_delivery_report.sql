-- Repeated deliveries per table.
WITH p AS (SELECT DISTINCT * FROM products),
u AS (SELECT DISTINCT * FROM users),
c AS (SELECT DISTINCT * FROM carts)
SELECT 'products' AS table_name, (SELECT count(*) FROM products) AS rows, count(*) AS distinct_rows,
       (SELECT count(*) FROM products) - count(*) AS exact_repeats, count(DISTINCT id) AS distinct_ids,
       (SELECT count(*) FROM (SELECT id FROM p GROUP BY id HAVING count(*) >= 2)) AS conflicting_ids
FROM p
UNION ALL
SELECT 'users', (SELECT count(*) FROM users), count(*), (SELECT count(*) FROM users) - count(*), count(DISTINCT id),
       (SELECT count(*) FROM (SELECT id FROM u GROUP BY id HAVING count(*) >= 2))
FROM u
UNION ALL
SELECT 'carts', (SELECT count(*) FROM carts), count(*), (SELECT count(*) FROM carts) - count(*), count(DISTINCT id),
       (SELECT count(*) FROM (SELECT id FROM c GROUP BY id HAVING count(*) >= 2))
FROM c
