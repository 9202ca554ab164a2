-- The products, units and stored total of each customer's cart.
WITH carts AS (
    SELECT * FROM shop_orders WHERE status IS NULL AND customerid IS NOT NULL
    QUALIFY orderid = min(orderid) OVER (PARTITION BY customerid)
), shown AS (
    SELECT orderid, prod_id, quantity
    FROM orderdetail JOIN products USING (prod_id) JOIN inventory USING (prod_id)
    JOIN movies USING (movieid)
)
SELECT customerid, orderid, orderdate, count(DISTINCT prod_id) AS distinct_items,
       coalesce(sum(quantity), 0)::BIGINT AS units, totalamount
FROM carts LEFT JOIN shown USING (orderid)
GROUP BY ALL
