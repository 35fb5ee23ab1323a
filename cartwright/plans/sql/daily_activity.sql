-- Carts, distinct customers and lines per cart day.
WITH c AS (
    SELECT TRY_CAST(substr(date, 1, 10) AS DATE) AS d, userId,
           CASE WHEN products IS NULL THEN NULL ELSE len(products) END AS n
    FROM (SELECT DISTINCT * FROM carts)
)
SELECT d AS shopping_date, strftime(d, '%a') AS day_of_week, count(*) AS total_carts,
       count(DISTINCT userId) AS unique_customers, CAST(sum(n) AS BIGINT) AS total_items
FROM c GROUP BY d ORDER BY d ASC NULLS LAST
