-- What all carts together want more of than is in stock.
SELECT prod_id, count(DISTINCT orderid) AS carts, sum(quantity)::BIGINT AS demand, stock,
       demand - stock AS missing
FROM shop_orders JOIN orderdetail USING (orderid) JOIN inventory USING (prod_id)
WHERE status IS NULL AND quantity > 0
GROUP BY prod_id, stock
HAVING demand > stock
