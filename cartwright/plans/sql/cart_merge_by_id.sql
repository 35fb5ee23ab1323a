-- The current carts table after merging every landed cart: latest landing per id, then greater
-- version (null lowest); rows still tied resolve to the greatest remaining columns.
SELECT DISTINCT ON (id) id, userId, date, products, __v, fetched_at
FROM carts
ORDER BY id, fetched_at DESC, __v DESC NULLS LAST, userId DESC NULLS LAST, date DESC NULLS LAST,
         products DESC NULLS LAST
