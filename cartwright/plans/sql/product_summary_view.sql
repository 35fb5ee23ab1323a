-- Unrounded catalog summary per category.
SELECT category, count(*) AS product_count, avg(price) AS avg_price, min(price) AS min_price,
       max(price) AS max_price, avg(rating.rate) AS avg_rating
FROM (SELECT DISTINCT * FROM products)
GROUP BY category
