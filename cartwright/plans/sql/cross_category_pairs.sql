-- Carts holding both of two categories, per unordered category pair.
WITH l AS (SELECT id, unnest(products) AS x FROM (SELECT DISTINCT * FROM carts)),
pc AS (SELECT DISTINCT id AS pid, category FROM products WHERE category IS NOT NULL),
cc AS (SELECT DISTINCT l.id, pc.category FROM l JOIN pc ON pc.pid = l.x.productId)
SELECT a.category AS category_a, b.category AS category_b, count(*) AS carts
FROM cc a JOIN cc b ON a.id = b.id AND a.category < b.category
GROUP BY 1, 2
