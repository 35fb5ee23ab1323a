-- Flat raw cart rows: lines kept whole.
SELECT id, userId, date, products, __v, fetched_at FROM carts
