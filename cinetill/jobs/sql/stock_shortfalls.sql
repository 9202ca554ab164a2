-- What single carts want more of than is in stock.
SELECT orderid, prod_id, sum(l.quantity)::BIGINT AS quantity, stock
FROM shop_orders JOIN orderdetail l USING (orderid) JOIN inventory USING (prod_id)
WHERE status IS NULL AND l.quantity > 0
GROUP BY ALL
HAVING sum(l.quantity) > stock
