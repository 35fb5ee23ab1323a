-- Accounts connected by a shared email or username, with the least id of their group.
WITH RECURSIVE k AS (
    SELECT DISTINCT id, 'e' AS kind, lower(trim(email)) AS v FROM users WHERE trim(email) <> ''
    UNION SELECT DISTINCT id, 'u', lower(trim(username)) FROM users WHERE trim(username) <> ''
),
link AS (SELECT DISTINCT a.id AS a, b.id AS b FROM k a JOIN k b ON a.kind = b.kind AND a.v = b.v),
reach AS (
    SELECT a, b FROM link
    UNION
    SELECT reach.a, link.b FROM reach JOIN link ON link.a = reach.b
)
SELECT a AS userid, min(b) AS group_id, count(*) AS accounts FROM reach GROUP BY a HAVING count(*) > 1
