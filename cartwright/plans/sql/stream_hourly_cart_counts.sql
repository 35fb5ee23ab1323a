-- Final state of the hourly cart counts: distinct rows per event hour with their units.
WITH c AS (
    SELECT date_trunc('hour', TRY_CAST(replace(substr(date, 1, 19), 'T', ' ') AS TIMESTAMP)) AS event_hour,
           coalesce(list_sum(list_transform(products, lambda x: coalesce(x.quantity, 0))), 0) AS units
    FROM (SELECT DISTINCT * FROM carts)
)
SELECT event_hour, count(*) AS carts, CAST(sum(units) AS BIGINT) AS units
FROM c WHERE event_hour IS NOT NULL GROUP BY event_hour
