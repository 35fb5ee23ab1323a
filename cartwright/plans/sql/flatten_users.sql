-- Flat raw customer rows: address, geolocation and name opened.
SELECT id, email, username, password, phone, __v,
       address.geolocation.lat AS address_geolocation_lat, address.geolocation.long AS address_geolocation_long,
       address.city AS address_city, address.street AS address_street, address.number AS address_number,
       address.zipcode AS address_zipcode, name.firstname AS name_firstname, name.lastname AS name_lastname
FROM users
