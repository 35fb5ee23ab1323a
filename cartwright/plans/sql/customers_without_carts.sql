-- Customer ids that no cart points at.
SELECT DISTINCT id FROM users u WHERE NOT EXISTS (SELECT 1 FROM carts c WHERE c.userId = u.id)
