-- An empty cart for each customer without one, numbered in customer order.
SELECT customerid,
       (SELECT coalesce(max(orderid), 0)
        FROM (SELECT orderid FROM shop_orders UNION ALL SELECT orderid FROM orderdetail))
           + row_number() OVER (ORDER BY customerid) AS orderid,
       DATE '2021-12-01' AS orderdate, 0::DECIMAL(18, 2) AS netamount, 15::DECIMAL(5, 2) AS tax,
       0::DECIMAL(18, 2) AS totalamount, NULL::VARCHAR AS status
FROM customers
ANTI JOIN (SELECT customerid FROM shop_orders WHERE status IS NULL) USING (customerid)
