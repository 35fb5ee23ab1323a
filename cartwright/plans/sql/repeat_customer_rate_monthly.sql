-- Per month: buying customers and those with two or more distinct carts.
WITH c AS (
    SELECT userId, id, date_trunc('month', TRY_CAST(substr(date, 1, 10) AS DATE)) AS month
    FROM (SELECT DISTINCT * FROM carts)
),
g AS (SELECT CAST(month AS DATE) AS month, userId, count(DISTINCT id) AS k FROM c
      WHERE userId IS NOT NULL AND month IS NOT NULL GROUP BY 1, 2)
SELECT month, count(*) AS customers, count(*) FILTER (WHERE k >= 2) AS repeat_customers,
       (count(*) FILTER (WHERE k >= 2)) / count(*) AS repeat_rate
FROM g GROUP BY month
