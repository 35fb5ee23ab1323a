-- Eight headline metrics as text.
WITH p AS (SELECT DISTINCT * FROM products),
s AS (
    SELECT count(*) AS n, count(DISTINCT category) AS k, max(price) AS max_price,
           sum(CAST(round(price * 10000) AS HUGEINT)) AS pu, count(price) AS pn,
           sum(CAST(round(rating.rate * 10000) AS HUGEINT)) AS ru, count(rating.rate) AS rn,
           count(*) FILTER (WHERE rating.rate >= 4) AS four
    FROM p
),
v AS (
    SELECT CAST(n AS VARCHAR) AS products,
           CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM users)) AS VARCHAR) AS users,
           CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM carts)) AS VARCHAR) AS carts,
           CASE WHEN k > 0 THEN CAST(CAST(((20 * n + k) // (2 * k)) AS DECIMAL(38, 0)) / 10 AS DECIMAL(38, 1))::VARCHAR END
               AS per_category,
           '$' || CAST(max_price AS DECIMAL(38, 2))::VARCHAR AS max_price,
           '$' || CAST(CAST(sign(pu) * ((200 * abs(pu) + pn * 10000) // (2 * pn * 10000)) AS DECIMAL(38, 0)) / 100
                       AS DECIMAL(38, 2))::VARCHAR AS avg_price,
           CAST(CAST(sign(ru) * ((200 * abs(ru) + rn * 10000) // (2 * rn * 10000)) AS DECIMAL(38, 0)) / 100
                AS DECIMAL(38, 2))::VARCHAR AS avg_rating,
           CAST(four AS VARCHAR) AS four
    FROM s
)
SELECT * FROM (
    SELECT 'BUSINESS_METRICS' AS metric_type, 'Total Products' AS metric, products AS value FROM v
    UNION ALL SELECT 'BUSINESS_METRICS', 'Total Customers', users FROM v
    UNION ALL SELECT 'BUSINESS_METRICS', 'Total Carts', carts FROM v
    UNION ALL SELECT 'BUSINESS_METRICS', 'Avg Products per Category', per_category FROM v
    UNION ALL SELECT 'REVENUE_METRICS', 'Highest Product Price', max_price FROM v
    UNION ALL SELECT 'REVENUE_METRICS', 'Average Product Price', avg_price FROM v
    UNION ALL SELECT 'QUALITY_METRICS', 'Average Product Rating', avg_rating FROM v
    UNION ALL SELECT 'QUALITY_METRICS', 'Products with 4+ Stars', four FROM v
) ORDER BY metric_type, metric
