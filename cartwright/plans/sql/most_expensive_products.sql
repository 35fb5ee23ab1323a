-- The ten most expensive distinct catalog rows.
SELECT id, title, category, price, rating.rate AS rating_rate, rating.count AS rating_count
FROM (SELECT DISTINCT * FROM products)
ORDER BY price DESC NULLS LAST, id ASC, title ASC NULLS LAST
LIMIT 10
