WITH current AS (
    SELECT * FROM (SELECT DISTINCT * FROM carts)
    QUALIFY rank() OVER (PARTITION BY id ORDER BY fetched_at DESC, __v DESC NULLS LAST) = 1
),
lines AS (
    SELECT id, TRY_CAST(substr(date, 1, 10) AS DATE) AS sales_date, unnest(products) AS line FROM current
)
SELECT sales_date, line.productId AS product_id, count(DISTINCT id) AS carts,
       CAST(coalesce(sum(line.quantity), 0) AS BIGINT) AS units
FROM lines
WHERE sales_date IS NOT NULL AND line.productId IS NOT NULL
GROUP BY ALL
