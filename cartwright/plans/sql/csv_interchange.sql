-- Flat carts as read back from CSV: lines travel as compact JSON text with explicit nulls.
SELECT id, userId, date, CASE WHEN products IS NULL THEN NULL ELSE to_json(products)::VARCHAR END AS products_json,
       __v, fetched_at
FROM carts
