-- Per landing day: carts, carts more than 24 hours late and the worst delay in hours.
WITH c AS (
    SELECT CAST(fetched_at AS DATE) AS landing_date,
           epoch_us(fetched_at) - epoch_us(TRY_CAST(replace(substr(date, 1, 19), 'T', ' ') AS TIMESTAMP)) AS us
    FROM (SELECT DISTINCT * FROM carts)
)
SELECT landing_date, count(*) AS carts, count(*) FILTER (WHERE us / 3600000000.0 > 24) AS late_carts,
       max(us / 3600000000.0) AS max_delay_hours
FROM c GROUP BY landing_date
