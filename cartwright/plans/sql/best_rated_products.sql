-- The fifteen best-rated items with at least 100 reviews, with exact price per rating point.
WITH p AS (
    SELECT id, title, category, price, rating.rate AS rating_rate, rating.count AS rating_count,
           CAST(round(price * 10000) AS HUGEINT) AS pu, CAST(round(rating.rate * 10000) AS HUGEINT) AS ru
    FROM (SELECT DISTINCT * FROM products)
)
SELECT id, title, category, price, rating_rate, rating_count,
       CASE WHEN ru <> 0 THEN sign(pu) * sign(ru) * ((200 * abs(pu) + abs(ru)) // (2 * abs(ru))) / 100.0 END
           AS price_per_rating_point
FROM p
WHERE rating_count >= 100
ORDER BY rating_rate DESC NULLS LAST, rating_count DESC NULLS LAST, id ASC, title ASC NULLS LAST
LIMIT 15
