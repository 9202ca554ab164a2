-- The customers, orders and order lines of each city.
SELECT city, count(DISTINCT c.customerid) AS customer_count,
       count(DISTINCT o.orderid) AS order_count, count(l.prod_id) AS line_count
FROM customers c
LEFT JOIN shop_orders o ON o.customerid = c.customerid
LEFT JOIN orderdetail l ON l.orderid = o.orderid
WHERE city IS NOT NULL
GROUP BY city
