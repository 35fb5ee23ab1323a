-- Carts, distinct customers and exact rounded mean lines per calendar month.
WITH c AS (
    SELECT TRY_CAST(substr(date, 1, 10) AS DATE) AS d, userId,
           CASE WHEN products IS NULL THEN NULL ELSE len(products) END AS n
    FROM (SELECT DISTINCT * FROM carts)
),
g AS (
    SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, strftime(d, '%b') AS month_name,
           count(*) AS total_carts, count(DISTINCT userId) AS unique_customers, sum(n) AS s, count(n) AS k
    FROM c GROUP BY 1, 2, 3
)
SELECT year, month, month_name, total_carts, unique_customers,
       CASE WHEN k > 0 THEN ((200 * s + k) // (2 * k)) / 100.0 END AS avg_items_per_cart
FROM g ORDER BY year ASC NULLS LAST, month ASC NULLS LAST
