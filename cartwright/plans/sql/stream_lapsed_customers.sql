WITH purchases AS (
    SELECT userId AS userid, min(fetched_at) AS landed_at FROM carts WHERE userId IS NOT NULL GROUP BY userId, id
),
steps AS (
    SELECT userid, landed_at, lead(landed_at) OVER customer AS next_at, count(*) OVER customer AS purchases
    FROM purchases
    WINDOW customer AS (PARTITION BY userid ORDER BY landed_at)
)
SELECT userid, landed_at AS last_purchase_at, landed_at + INTERVAL 2160 HOUR AS alert_at, purchases
FROM steps
WHERE landed_at + INTERVAL 2160 HOUR <= coalesce(next_at, (SELECT max(fetched_at) FROM carts))
