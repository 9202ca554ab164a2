-- The number of carts and of orders in each known status.
SELECT coalesce(known.status, 'cart') AS status, count(o.orderid) AS n
FROM (VALUES (NULL), ('Paid'), ('Processed'), ('Shipped')) known(status)
LEFT JOIN shop_orders o ON o.status IS NOT DISTINCT FROM known.status
GROUP BY known.status
