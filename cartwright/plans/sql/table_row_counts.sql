-- Distinct row count of each shop table.
SELECT 'products' AS table_name, count(*) AS row_count FROM (SELECT DISTINCT * FROM products)
UNION ALL SELECT 'users', count(*) FROM (SELECT DISTINCT * FROM users)
UNION ALL SELECT 'carts', count(*) FROM (SELECT DISTINCT * FROM carts)
