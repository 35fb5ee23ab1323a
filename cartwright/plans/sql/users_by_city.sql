-- Customers per city and each city's exact rounded percentage of customers with a city.
WITH c AS (SELECT address.city AS address_city FROM (SELECT DISTINCT * FROM users) WHERE address.city IS NOT NULL),
g AS (SELECT address_city, count(*) AS user_count FROM c GROUP BY address_city),
t AS (SELECT count(*) AS n FROM c)
SELECT address_city, user_count, ((20000 * user_count + n) // (2 * n)) / 100.0 AS percentage
FROM g, t
ORDER BY user_count DESC, address_city ASC
