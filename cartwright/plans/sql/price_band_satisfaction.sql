-- Rating level and share of highly rated items per price band (known prices only).
WITH p AS (
    SELECT rating.rate AS rate, rating.count AS reviews,
           CASE WHEN price < 25 THEN 'Under $25' WHEN price < 50 THEN '$25-$49' WHEN price < 100 THEN '$50-$99'
                WHEN price < 200 THEN '$100-$199' ELSE '$200+' END AS price_range
    FROM (SELECT DISTINCT * FROM products) WHERE price IS NOT NULL
)
SELECT price_range, count(*) AS product_count, count(rate) AS rated_count, avg(rate) AS avg_rating,
       CASE WHEN count(rate) > 0 THEN (count(*) FILTER (WHERE rate >= 4)) / count(rate) END AS high_share,
       avg(reviews) AS avg_reviews
FROM p GROUP BY price_range
