-- The stored alerts, and those raised by the paid order that leaves a stock at exactly 0.
WITH booked AS (
    SELECT prod_id, orderid,
           sum(sum(quantity)) OVER (PARTITION BY prod_id ORDER BY orderdate NULLS LAST, orderid)
               AS units
    FROM shop_orders JOIN orderdetail USING (orderid)
    WHERE status = 'Paid' AND quantity > 0
    GROUP BY prod_id, orderid, orderdate
)
SELECT prod_id, empty_date, NULL::BIGINT AS orderid FROM inventory WHERE empty_date IS NOT NULL
UNION ALL
SELECT prod_id, TIMESTAMP '2021-12-01 00:00:00', orderid
FROM booked JOIN inventory USING (prod_id)
WHERE empty_date IS NULL AND units = stock
