-- Daily revenue and its trailing seven-calendar-day total, both rounded to cents exactly.
WITH c AS (SELECT *, TRY_CAST(substr(date, 1, 10) AS DATE) AS d FROM (SELECT DISTINCT * FROM carts)),
p AS (SELECT DISTINCT * FROM products),
days AS (SELECT DISTINCT d FROM c WHERE d IS NOT NULL),
l AS (SELECT d, unnest(products) AS x FROM c WHERE d IS NOT NULL),
r AS (SELECT l.d, sum(l.x.quantity * CAST(round(p.price * 10000) AS HUGEINT)) AS ru FROM l JOIN p ON p.id = l.x.productId GROUP BY l.d),
dr AS (SELECT days.d, coalesce(r.ru, 0) AS ru FROM days LEFT JOIN r USING (d)),
w AS (SELECT a.d, sum(b.ru) AS wu FROM dr a JOIN dr b ON b.d BETWEEN a.d - INTERVAL 6 DAY AND a.d GROUP BY a.d)
SELECT dr.d AS cart_date,
       sign(dr.ru) * ((2 * abs(dr.ru) + 100) // 200) / 100.0 AS day_revenue,
       sign(w.wu) * ((2 * abs(w.wu) + 100) // 200) / 100.0 AS revenue_7d
FROM dr JOIN w USING (d)
