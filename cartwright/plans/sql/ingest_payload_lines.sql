-- Outcome of each raw JSON line: malformed unless exactly one JSON object; partial when a present
-- value does not have its declared type; the decoded id when it is a whole number.
WITH l AS (
    SELECT line_id, source, trim(body) AS b,
           CASE WHEN json_valid(trim(body)) THEN json_type(trim(body)) = 'OBJECT' ELSE false END AS ok
    FROM payload_lines
),
c AS (
    SELECT line_id, source, ok,
           CASE WHEN ok AND source = 'products' THEN
                 coalesce(json_type(b, '$.id') IN ('UBIGINT', 'BIGINT', 'NULL'), true)
                 AND coalesce(json_type(b, '$.title') IN ('VARCHAR', 'NULL'), true)
                 AND coalesce(json_type(b, '$.price') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'NULL'), true)
                 AND coalesce(json_type(b, '$.description') IN ('VARCHAR', 'NULL'), true)
                 AND coalesce(json_type(b, '$.category') IN ('VARCHAR', 'NULL'), true)
                 AND coalesce(json_type(b, '$.image') IN ('VARCHAR', 'NULL'), true)
                 AND coalesce(json_type(b, '$.rating') IN ('OBJECT', 'NULL'), true)
                 AND coalesce(json_type(b, '$.rating.rate') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'NULL'), true)
                 AND coalesce(json_type(b, '$.rating.count') IN ('UBIGINT', 'BIGINT', 'NULL'), true)
                WHEN ok AND source = 'users' THEN
                 coalesce(json_type(b, '$.id') IN ('UBIGINT', 'BIGINT', 'NULL'), true)
                 AND coalesce(json_type(b, '$.email') IN ('VARCHAR', 'NULL'), true)
                 AND coalesce(json_type(b, '$.username') IN ('VARCHAR', 'NULL'), true)
                 AND coalesce(json_type(b, '$.password') IN ('VARCHAR', 'NULL'), true)
                 AND coalesce(json_type(b, '$.phone') IN ('VARCHAR', 'NULL'), true)
                 AND coalesce(json_type(b, '$.__v') IN ('UBIGINT', 'BIGINT', 'NULL'), true)
                 AND coalesce(json_type(b, '$.address') IN ('OBJECT', 'NULL'), true)
                 AND coalesce(json_type(b, '$.address.geolocation') IN ('OBJECT', 'NULL'), true)
                 AND coalesce(json_type(b, '$.address.geolocation.lat') IN ('VARCHAR', 'NULL'), true)
                 AND coalesce(json_type(b, '$.address.geolocation.long') IN ('VARCHAR', 'NULL'), true)
                 AND coalesce(json_type(b, '$.address.city') IN ('VARCHAR', 'NULL'), true)
                 AND coalesce(json_type(b, '$.address.street') IN ('VARCHAR', 'NULL'), true)
                 AND coalesce(json_type(b, '$.address.number') IN ('UBIGINT', 'BIGINT', 'NULL'), true)
                 AND coalesce(json_type(b, '$.address.zipcode') IN ('VARCHAR', 'NULL'), true)
                 AND coalesce(json_type(b, '$.name') IN ('OBJECT', 'NULL'), true)
                 AND coalesce(json_type(b, '$.name.firstname') IN ('VARCHAR', 'NULL'), true)
                 AND coalesce(json_type(b, '$.name.lastname') IN ('VARCHAR', 'NULL'), true)
                WHEN ok AND source = 'carts' THEN
                 coalesce(json_type(b, '$.id') IN ('UBIGINT', 'BIGINT', 'NULL'), true)
                 AND coalesce(json_type(b, '$.userId') IN ('UBIGINT', 'BIGINT', 'NULL'), true)
                 AND coalesce(json_type(b, '$.date') IN ('VARCHAR', 'NULL'), true)
                 AND coalesce(json_type(b, '$.products') IN ('ARRAY', 'NULL'), true)
                 AND coalesce(list_bool_and(list_transform(json_type(b, '$.products[*]'), lambda x: x IN ('OBJECT', 'NULL'))), true)
                 AND coalesce(list_bool_and(list_transform(json_type(b, '$.products[*].productId'), lambda x: x IN ('UBIGINT', 'BIGINT', 'NULL'))), true)
                 AND coalesce(list_bool_and(list_transform(json_type(b, '$.products[*].quantity'), lambda x: x IN ('UBIGINT', 'BIGINT', 'NULL'))), true)
                 AND coalesce(json_type(b, '$.__v') IN ('UBIGINT', 'BIGINT', 'NULL'), true)
           END AS fits,
           CASE WHEN ok AND json_type(b, '$.id') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(b, '$.id') AS BIGINT) END
               AS record_id
    FROM l
)
SELECT line_id, source,
       CASE WHEN NOT ok OR fits IS NULL THEN 'malformed' WHEN NOT fits THEN 'partial' ELSE 'parsed' END AS status,
       CASE WHEN ok AND fits IS NOT NULL THEN record_id END AS record_id
FROM c
