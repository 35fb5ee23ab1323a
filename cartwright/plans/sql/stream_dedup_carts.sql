-- Final state of the deduplicated cart stream: every distinct landed row once.
SELECT DISTINCT * FROM carts
