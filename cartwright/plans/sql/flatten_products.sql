-- Flat raw catalog rows: the rating struct opened.
SELECT id, title, price, description, category, image, rating.rate AS rating_rate, rating.count AS rating_count
FROM products
