-- Items and exact rounded mean rating per fixed price band.
WITH p AS (
    SELECT price, rating.rate AS rate,
           CASE WHEN price < 25 THEN 'Under $25' WHEN price < 50 THEN '$25-$49' WHEN price < 100 THEN '$50-$99'
                WHEN price < 200 THEN '$100-$199' ELSE '$200+' END AS price_range
    FROM (SELECT DISTINCT * FROM products)
),
g AS (
    SELECT price_range, count(*) AS product_count,
           sum(CAST(round(rate * 10000) AS HUGEINT)) AS ru, count(rate) AS rn, min(price) AS floor_price
    FROM p GROUP BY price_range
)
SELECT price_range, product_count,
       CASE WHEN rn > 0 THEN sign(ru) * ((200 * abs(ru) + rn * 10000) // (2 * rn * 10000)) / 100.0 END AS avg_rating
FROM g ORDER BY floor_price ASC NULLS LAST
