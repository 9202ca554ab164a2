-- Funds, cart and past orders of each customer who has logged in.
WITH lines AS (
    SELECT orderid, prod_id, movieid, quantity
    FROM orderdetail JOIN products USING (prod_id) JOIN movies USING (movieid)
), carts AS (
    SELECT customerid, orderid AS cart_orderid, totalamount AS cart_total
    FROM shop_orders WHERE status IS NULL
    QUALIFY row_number() OVER (PARTITION BY customerid ORDER BY orderid) = 1
), units AS (
    SELECT orderid AS cart_orderid, sum(quantity) AS cart_units
    FROM lines JOIN inventory USING (prod_id) GROUP BY orderid
), history AS (
    SELECT customerid, count(*) AS order_count, sum(totalamount) AS spent,
           first(orderid ORDER BY orderdate DESC NULLS LAST, orderid) AS last_orderid
    FROM shop_orders WHERE status IS NOT NULL GROUP BY customerid
), bought AS (
    SELECT customerid, count(DISTINCT movieid) AS movie_count
    FROM shop_orders JOIN lines USING (orderid) WHERE status IS NOT NULL GROUP BY customerid
)
SELECT customerid, balance, loyalty, cart_orderid, cart_total,
       coalesce(cart_units, 0)::BIGINT AS cart_units,
       coalesce(order_count, 0) AS order_count,
       coalesce(spent, 0)::DECIMAL(28, 2) AS spent,
       coalesce(movie_count, 0) AS movie_count,
       last_orderid
FROM customers
LEFT JOIN carts USING (customerid)
LEFT JOIN units USING (cart_orderid)
LEFT JOIN history USING (customerid)
LEFT JOIN bought USING (customerid)
WHERE customerid IN (SELECT customerid FROM store_requests WHERE kind = 'login')
