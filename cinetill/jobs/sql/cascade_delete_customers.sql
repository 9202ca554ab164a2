-- The orders and lines that go with each closed account.
SELECT c.customerid, count(DISTINCT o.orderid) AS orders_deleted, count(l.orderid) AS lines_deleted
FROM customers c
LEFT JOIN shop_orders o ON o.customerid = c.customerid
LEFT JOIN orderdetail l ON l.orderid = o.orderid
WHERE c.customerid IN (SELECT customerid FROM account_events WHERE kind = 'close')
GROUP BY c.customerid
