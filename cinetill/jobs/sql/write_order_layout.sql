-- The orders, customers and total of each month and status.
SELECT strftime(orderdate, '%Y%m') AS order_month, status, count(*) AS order_count,
       count(DISTINCT customerid) AS customer_count, sum(totalamount)::DECIMAL(28, 2) AS total
FROM shop_orders
GROUP BY ALL
