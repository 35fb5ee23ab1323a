-- Item pairs bought together in at least ten carts, with confidence and lift.
WITH l AS (SELECT id, unnest(products) AS x FROM (SELECT DISTINCT * FROM carts)),
ci AS (SELECT DISTINCT id, x.productId AS pid FROM l WHERE x.productId IS NOT NULL),
n AS (SELECT count(DISTINCT id) AS n FROM ci),
cnt AS (SELECT pid, count(*) AS k FROM ci GROUP BY pid),
pr AS (
    SELECT a.pid AS product_a, b.pid AS product_b, count(*) AS pair_carts
    FROM ci a JOIN ci b ON a.id = b.id AND a.pid < b.pid
    GROUP BY 1, 2 HAVING count(*) >= 10
)
SELECT product_a, product_b, pair_carts, ca.k AS carts_a, cb.k AS carts_b,
       pair_carts / ca.k AS confidence_ab, pair_carts * n / (ca.k * cb.k) AS lift
FROM pr JOIN cnt ca ON ca.pid = product_a JOIN cnt cb ON cb.pid = product_b, n
