-- The ten most common (zip prefix, city) pairs.
SELECT substr(address.zipcode, 1, 5) AS zip_prefix, address.city AS address_city, count(*) AS user_count
FROM (SELECT DISTINCT * FROM users)
WHERE address.zipcode IS NOT NULL AND address.city IS NOT NULL
GROUP BY 1, 2
ORDER BY user_count DESC, zip_prefix ASC, address_city ASC
LIMIT 10
