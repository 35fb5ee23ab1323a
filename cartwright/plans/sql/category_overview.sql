-- The short category report: no price range.
WITH p AS (SELECT DISTINCT * FROM products),
s AS (
    SELECT category,
           count(*) AS product_count,
           sum(CAST(round(price * 10000) AS HUGEINT)) AS pu, count(price) AS pn,
           sum(CAST(round(rating.rate * 10000) AS HUGEINT)) AS ru, count(rating.rate) AS rn,
           CAST(sum(rating.count) AS BIGINT) AS total_reviews
    FROM p GROUP BY category
)
SELECT category, product_count,
       CASE WHEN pn > 0 THEN sign(pu) * ((200 * abs(pu) + pn * 10000) // (2 * pn * 10000)) / 100.0 END AS avg_price,
       CASE WHEN rn > 0 THEN sign(ru) * ((200 * abs(ru) + rn * 10000) // (2 * rn * 10000)) / 100.0 END AS avg_rating,
       total_reviews
FROM s
ORDER BY avg_rating DESC NULLS LAST, avg_price DESC NULLS LAST, category ASC NULLS LAST
