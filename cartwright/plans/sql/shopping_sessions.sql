WITH timed AS (
  SELECT DISTINCT userId, id, try_strptime(substr(date, 1, 19), '%Y-%m-%dT%H:%M:%S') AS made_at, products
  FROM carts WHERE userId IS NOT NULL
), ordered AS (
  SELECT *, lag(made_at) OVER (PARTITION BY userId ORDER BY made_at, id) AS before FROM timed WHERE made_at IS NOT NULL
), numbered AS (
  SELECT *, count(*) FILTER (WHERE before IS NULL OR made_at > before + INTERVAL 24 HOUR)
    OVER (PARTITION BY userId ORDER BY made_at RANGE UNBOUNDED PRECEDING) AS session
  FROM ordered
), items AS (
  SELECT userId, session, count(DISTINCT line.productId) AS items
  FROM (SELECT userId, session, unnest(products) AS line FROM numbered) GROUP BY ALL
)
SELECT n.userId AS userid, min(made_at) AS session_start, max(made_at) AS session_end, count(DISTINCT id) AS carts,
  coalesce(any_value(items), 0) AS items
FROM numbered n LEFT JOIN items i ON n.userId = i.userId AND n.session = i.session
GROUP BY n.userId, n.session
