-- Order amounts, worked out from the lines where either is missing.
WITH totals AS (
    SELECT o.orderid, netamount, tax, totalamount, sum(price) AS net,
           count(l.orderid) > 0 AND (netamount IS NULL OR totalamount IS NULL) AS filled
    FROM shop_orders o LEFT JOIN orderdetail l ON l.orderid = o.orderid
    GROUP BY o.orderid, netamount, tax, totalamount
)
SELECT orderid, if(filled, net, netamount)::DECIMAL(18, 2) AS netamount,
       if(filled, round(net * (100 + tax) * 0.01, 2), totalamount)::DECIMAL(18, 2) AS totalamount,
       filled
FROM totals
