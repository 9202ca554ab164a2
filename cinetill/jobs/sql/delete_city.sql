-- The rows of each table that deleting the city "herman" removes and leaves.
WITH residents AS (
    SELECT customerid FROM customers WHERE city = 'herman'
), marked(table_name, gone) AS (
    SELECT 'customers', city = 'herman' FROM customers
    UNION ALL
    SELECT 'shop_orders', customerid IN (FROM residents) FROM shop_orders
    UNION ALL
    SELECT 'orderdetail',
           orderid IN (SELECT orderid FROM shop_orders JOIN residents USING (customerid))
    FROM orderdetail
)
SELECT t.table_name, count(m.table_name) AS rows_before, count(*) FILTER (gone) AS deleted,
       rows_before - deleted AS rows_after
FROM (VALUES ('customers'), ('shop_orders'), ('orderdetail')) t(table_name)
LEFT JOIN marked m ON m.table_name = t.table_name
GROUP BY t.table_name
