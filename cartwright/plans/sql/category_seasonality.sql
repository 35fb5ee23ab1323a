-- Mean units of each category per calendar month, and as a ratio to its average month.
WITH c AS (
    SELECT *, date_trunc('month', TRY_CAST(substr(date, 1, 10) AS DATE)) AS m FROM (SELECT DISTINCT * FROM carts)
),
p AS (SELECT DISTINCT * FROM products),
period AS (
    SELECT unnest(generate_series(min(m)::TIMESTAMP, max(m)::TIMESTAMP, INTERVAL 1 MONTH)) AS m FROM c WHERE m IS NOT NULL
),
times AS (SELECT month(m) AS month, count(*) AS n FROM period GROUP BY 1),
l AS (SELECT m, unnest(products) AS x FROM c WHERE m IS NOT NULL),
j AS (SELECT p.category, month(l.m) AS month, l.x.quantity AS q FROM l JOIN p ON p.id = l.x.productId),
total AS (SELECT category, coalesce(sum(q), 0) AS units FROM j GROUP BY 1),
u AS (SELECT category, month, sum(q) AS units FROM j GROUP BY 1, 2)
SELECT t.category, CAST(times.month AS INTEGER) AS month, coalesce(u.units, 0) / times.n AS mean_units,
       coalesce(u.units, 0) / times.n / nullif(t.units / (SELECT count(*) FROM period), 0) AS seasonal_index
FROM total t CROSS JOIN times
LEFT JOIN u ON u.category IS NOT DISTINCT FROM t.category AND u.month = times.month
