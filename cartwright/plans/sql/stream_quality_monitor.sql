-- Final state of the feed health monitor: every landed row per landing hour.
WITH c AS (SELECT *, date_trunc('hour', fetched_at) AS landing_hour FROM carts),
lines AS (
    SELECT landing_hour, count(*) AS unknown_lines
    FROM (SELECT landing_hour, unnest(products) AS x FROM c) l
    WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.id = l.x.productId)
    GROUP BY landing_hour
)
SELECT c.landing_hour, count(*) AS rows,
       count(*) FILTER (WHERE userId IS NULL) AS null_user,
       count(*) FILTER (WHERE userId IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users u WHERE u.id = c.userId))
           AS unknown_user,
       count(*) FILTER (WHERE date IS NULL) AS null_date,
       count(*) FILTER (WHERE products IS NULL OR len(products) = 0) AS empty_carts,
       coalesce(any_value(lines.unknown_lines), 0) AS unknown_lines
FROM c LEFT JOIN lines USING (landing_hour)
GROUP BY c.landing_hour
