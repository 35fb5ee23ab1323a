-- Cleaning counts per flattened raw dataset: rows in, exact repeats, all-null rows, rows out.
WITH fp AS (
    SELECT id, title, price, description, category, image, rating.rate AS rating_rate, rating.count AS rating_count
    FROM products
),
fu AS (
    SELECT id, email, username, password, phone, __v, address.geolocation.lat AS lat, address.geolocation.long AS lng,
           address.city AS city, address.street AS street, address.number AS number, address.zipcode AS zipcode,
           name.firstname AS firstname, name.lastname AS lastname
    FROM users
),
fc AS (SELECT id, userId, date, products, __v, fetched_at FROM carts),
s AS (
    SELECT 'products' AS dataset, (SELECT count(*) FROM fp) AS rows_in, (SELECT count(*) FROM (SELECT DISTINCT * FROM fp)) AS d,
           (SELECT count(*) FROM (SELECT DISTINCT * FROM fp) x WHERE COLUMNS(*) IS NULL) AS e,
           'id,title,price,description,category,image,rating_rate,rating_count' AS column_names
    UNION ALL
    SELECT 'users', (SELECT count(*) FROM fu), (SELECT count(*) FROM (SELECT DISTINCT * FROM fu)),
           (SELECT count(*) FROM (SELECT DISTINCT * FROM fu) x WHERE COLUMNS(*) IS NULL),
           'id,email,username,password,phone,__v,address_geolocation_lat,address_geolocation_long,address_city,'
           || 'address_street,address_number,address_zipcode,name_firstname,name_lastname'
    UNION ALL
    SELECT 'carts', (SELECT count(*) FROM fc), (SELECT count(*) FROM (SELECT DISTINCT * FROM fc)),
           (SELECT count(*) FROM (SELECT DISTINCT * FROM fc) x WHERE COLUMNS(*) IS NULL),
           'id,userid,date,products,__v,fetched_at'
)
SELECT dataset, rows_in, rows_in - d AS repeats_removed, e AS empty_removed, d - e AS rows_out, column_names FROM s
