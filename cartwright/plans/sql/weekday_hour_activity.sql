-- Carts and distinct customers per weekday and hour of the written cart time.
WITH c AS (
    SELECT TRY_CAST(replace(substr(date, 1, 19), 'T', ' ') AS TIMESTAMP) AS t, userId
    FROM (SELECT DISTINCT * FROM carts)
)
SELECT strftime(t, '%a') AS day_of_week, CAST(hour(t) AS INTEGER) AS hour, count(*) AS carts,
       count(DISTINCT userId) AS customers
FROM c WHERE t IS NOT NULL GROUP BY 1, 2
