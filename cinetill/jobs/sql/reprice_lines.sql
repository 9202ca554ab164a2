-- Order lines at the list price deflated by 2% a year from 2021 to the year of their order.
WITH joined AS (
    SELECT l.*, p.price AS list_price, 2021 - year(o.orderdate) AS age,
           o.orderid IS NOT NULL AND p.prod_id IS NOT NULL AS repriced
    FROM orderdetail l
    LEFT JOIN shop_orders o ON o.orderid = l.orderid
    LEFT JOIN products p ON p.prod_id = l.prod_id
)
SELECT orderid, prod_id, quantity, price AS old_price,
       if(repriced, quantity * round((list_price / pow(1.02, age))::DECIMAL(24, 11), 2), price)
           ::DECIMAL(18, 2) AS price,
       repriced
FROM joined
