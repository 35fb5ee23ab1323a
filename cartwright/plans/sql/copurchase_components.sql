-- Items labelled by the least item of their co-purchase component (items linked through shared carts).
WITH RECURSIVE ci AS (
    SELECT DISTINCT id, x.productId AS node
    FROM (SELECT id, unnest(products) AS x FROM (SELECT DISTINCT * FROM carts))
    WHERE x.productId IS NOT NULL
),
star AS (SELECT ci.node AS a, m.least AS b FROM ci JOIN (SELECT id, min(node) AS least FROM ci GROUP BY id) m USING (id)),
e AS (SELECT a AS src, b AS dst FROM star UNION SELECT b, a FROM star),
reach(node, comp) AS (
    SELECT DISTINCT node, node FROM ci
    UNION
    SELECT e.dst, reach.comp FROM reach JOIN e ON e.src = reach.node
)
SELECT node AS product_id, min(comp) AS component FROM reach GROUP BY node
