-- Value of each customer's first cart, and number and mean value of the later ones.
WITH c AS (
    SELECT row_number() OVER () AS n, id, userId, fetched_at, __v, products,
           TRY_CAST(replace(substr(date, 1, 19), 'T', ' ') AS TIMESTAMP) AS t
    FROM carts
),
p AS (SELECT DISTINCT * FROM products),
l AS (SELECT n, unnest(products) AS x FROM c),
v AS (SELECT l.n, sum(l.x.quantity * CAST(p.price AS DECIMAL(18, 4))) AS value FROM l JOIN p ON p.id = l.x.productId GROUP BY 1),
r AS (
    SELECT c.*, coalesce(v.value, 0) AS value, row_number() OVER (
        PARTITION BY id ORDER BY fetched_at DESC NULLS LAST, __v DESC NULLS LAST, userId DESC NULLS LAST,
        t DESC NULLS LAST, coalesce(v.value, 0) DESC) AS version
    FROM c LEFT JOIN v USING (n)
),
k AS (
    SELECT *, row_number() OVER (PARTITION BY userId ORDER BY t, id) AS place
    FROM r WHERE version = 1 AND userId IS NOT NULL AND t IS NOT NULL
)
SELECT userId AS userid, max(id) FILTER (place = 1) AS first_cart_id,
       CAST(max(value) FILTER (place = 1) AS DOUBLE) AS first_cart_value, count(*) - 1 AS later_carts,
       CAST(sum(value) FILTER (place > 1) AS DOUBLE) / nullif(count(*) - 1, 0) AS later_mean_value
FROM k GROUP BY userId
