-- The lines of each customer's cart.
WITH carts AS (
    SELECT customerid, min(orderid) AS orderid FROM shop_orders
    WHERE status IS NULL AND customerid IS NOT NULL GROUP BY customerid
)
SELECT customerid, orderid, prod_id, movietitle, quantity, l.price AS line_price,
       p.price AS unit_price, description, stock
FROM carts
JOIN orderdetail l USING (orderid)
JOIN products p USING (prod_id)
JOIN inventory USING (prod_id)
JOIN movies USING (movieid)
