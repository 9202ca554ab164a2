-- Whether each checkout request could be paid, taken alone.
WITH carts AS (
    SELECT customerid, orderid, (totalamount * 100)::BIGINT AS cost, balance, loyalty,
           orderid IN (SELECT orderid
               FROM orderdetail JOIN inventory USING (prod_id) WHERE quantity > 0)
               AS filled
    FROM shop_orders JOIN customers USING (customerid)
    WHERE status IS NULL
    QUALIFY orderid = min(orderid) OVER (PARTITION BY customerid)
), decided AS (
    SELECT event_id, orderid, cost,
           if(pay_method = 'use_points', loyalty, balance) - cost AS remaining,
           CASE WHEN orderid IS NULL THEN 'no_cart'
                WHEN NOT filled THEN 'empty'
                WHEN coalesce(remaining < 0, true) THEN 'no_funds' END AS reason
    FROM (SELECT DISTINCT * FROM store_requests WHERE kind = 'checkout')
    LEFT JOIN carts USING (customerid)
)
SELECT event_id, orderid, reason IS NULL AS approved, reason, cost, remaining FROM decided
