-- Customers' placed orders, numbered newest first, with their lines at list prices.
WITH nested AS (
    SELECT orderid,
           list({prod_id: prod_id, title: movietitle, quantity: quantity,
                 amount: (quantity * p.price)::DECIMAL(18, 2)}
                ORDER BY prod_id, quantity NULLS FIRST) AS order_lines
    FROM orderdetail JOIN products p USING (prod_id) JOIN movies USING (movieid)
    GROUP BY orderid
)
SELECT orderid, customerid,
       row_number() OVER (PARTITION BY customerid ORDER BY orderdate DESC NULLS LAST, orderid)
           AS place,
       orderdate, totalamount, coalesce(order_lines, []) AS order_lines
FROM shop_orders LEFT JOIN nested USING (orderid)
WHERE status IS NOT NULL AND customerid IS NOT NULL
