-- Eight data quality checks as text.
WITH p AS (SELECT DISTINCT * FROM products),
u AS (SELECT DISTINCT * FROM users),
c AS (SELECT DISTINCT * FROM carts)
SELECT * FROM (
    SELECT 'Products' AS table_name, 'Total Records' AS check_type, CAST(count(*) AS VARCHAR) AS result FROM p
    UNION ALL SELECT 'Products', 'Missing Prices', CAST(count(*) FILTER (WHERE price IS NULL) AS VARCHAR) FROM p
    UNION ALL SELECT 'Products', 'Invalid Ratings',
        CAST(count(*) FILTER (WHERE rating.rate < 0 OR rating.rate > 5) AS VARCHAR) FROM p
    UNION ALL SELECT 'Users', 'Total Records', CAST(count(*) AS VARCHAR) FROM u
    UNION ALL SELECT 'Users', 'Missing Emails', CAST(count(*) FILTER (WHERE email IS NULL) AS VARCHAR) FROM u
    UNION ALL SELECT 'Users', 'Invalid Emails', CAST(count(*) FILTER (WHERE email NOT LIKE '%@%.%') AS VARCHAR) FROM u
    UNION ALL SELECT 'Carts', 'Total Records', CAST(count(*) AS VARCHAR) FROM c
    UNION ALL SELECT 'Carts', 'Orphaned Carts',
        CAST(count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM u WHERE u.id = c.userId)) AS VARCHAR) FROM c
) ORDER BY table_name, check_type
