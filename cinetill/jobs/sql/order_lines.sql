-- Order lines with customer, title and list price.
SELECT o.customerid, l.orderid, l.prod_id, m.movietitle, p.price, l.quantity
FROM orderdetail l
JOIN shop_orders o USING (orderid)
JOIN products p USING (prod_id)
JOIN movies m USING (movieid)
