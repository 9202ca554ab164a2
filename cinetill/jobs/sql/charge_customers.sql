-- Customers' funds after paying for their paid orders.
WITH bills AS (
    SELECT customerid, (sum(totalamount) * 100)::BIGINT AS charged,
           sum(floor(5 * totalamount + 0.5))::BIGINT AS earned
    FROM shop_orders WHERE status = 'Paid' AND totalamount IS NOT NULL GROUP BY customerid
), methods AS (
    SELECT customerid, pay_method FROM store_requests WHERE kind = 'checkout'
    QUALIFY row_number() OVER (PARTITION BY customerid ORDER BY ts DESC, event_id DESC) = 1
)
SELECT customerid, charged, earned,
       balance - if(pay_method = 'use_points', 0, charged) AS balance,
       loyalty - if(pay_method = 'use_points', charged, 0) + earned AS loyalty
FROM customers JOIN bills USING (customerid) LEFT JOIN methods USING (customerid)
