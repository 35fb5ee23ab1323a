-- Final state of the validated cart stream: distinct valid rows with their written clock time.
SELECT id, userId, TRY_CAST(replace(substr(date, 1, 19), 'T', ' ') AS TIMESTAMP) AS cart_time, products, __v, fetched_at
FROM (SELECT DISTINCT * FROM carts)
WHERE userId IS NOT NULL AND date IS NOT NULL AND products IS NOT NULL
  AND regexp_matches(date, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}')
  AND TRY_CAST(replace(substr(date, 1, 19), 'T', ' ') AS TIMESTAMP) IS NOT NULL
  AND len(list_filter(products, lambda x: x.productId IS NULL OR x.quantity IS NULL)) = 0
