-- Ratings spread over star levels per category.
WITH p AS (
    SELECT category,
           CASE WHEN rating.rate IS NULL THEN 'none' WHEN rating.rate < 0 OR rating.rate > 5 THEN 'invalid'
                ELSE CAST(CAST(floor(rating.rate) AS BIGINT) AS VARCHAR) END AS star
    FROM (SELECT DISTINCT * FROM products)
),
g AS (SELECT category, star, count(*) AS products FROM p GROUP BY category, star)
SELECT category, star, products, products / sum(products) OVER (PARTITION BY category) AS share FROM g
