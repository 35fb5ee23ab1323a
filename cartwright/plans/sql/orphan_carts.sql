-- Cart rows whose customer does not exist.
SELECT id AS cart_id, userId AS userid, TRY_CAST(substr(date, 1, 10) AS DATE) AS cart_date,
       CAST(CASE WHEN products IS NULL THEN NULL ELSE len(products) END AS INTEGER) AS line_count, fetched_at
FROM (SELECT DISTINCT * FROM carts) c
WHERE NOT EXISTS (SELECT 1 FROM users u WHERE u.id = c.userId)
