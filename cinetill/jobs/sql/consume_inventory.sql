-- The inventory after booking all paid orders.
WITH sold AS (
    SELECT prod_id, quantity FROM shop_orders JOIN orderdetail USING (orderid)
    WHERE status = 'Paid' AND quantity > 0
), booked AS (
    SELECT prod_id, stock, units_sold, coalesce(sum(quantity), 0)::BIGINT AS consumed
    FROM inventory LEFT JOIN sold USING (prod_id) GROUP BY ALL
)
SELECT prod_id, consumed, stock - consumed AS stock, units_sold + consumed AS units_sold FROM booked
