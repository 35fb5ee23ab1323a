-- Active customers per month after the first-purchase month, as a share of the cohort.
WITH c AS (
    SELECT DISTINCT userId, CAST(date_trunc('month', TRY_CAST(substr(date, 1, 10) AS DATE)) AS DATE) AS m
    FROM (SELECT DISTINCT * FROM carts)
    WHERE userId IS NOT NULL AND TRY_CAST(substr(date, 1, 10) AS DATE) IS NOT NULL
),
f AS (SELECT userId, min(m) AS cohort_month FROM c GROUP BY userId),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM f GROUP BY cohort_month),
a AS (
    SELECT f.cohort_month, CAST(date_diff('month', f.cohort_month, c.m) AS INTEGER) AS month_offset, count(*) AS active_customers
    FROM c JOIN f USING (userId) GROUP BY 1, 2
)
SELECT a.cohort_month, a.month_offset, a.active_customers, s.cohort_size, a.active_customers / s.cohort_size AS retention
FROM a JOIN s USING (cohort_month)
