-- The orders whose amounts differ from the sum of their lines.
WITH totals AS (
    SELECT o.orderid, netamount, totalamount, coalesce(sum(price), 0)::DECIMAL(18, 2) AS line_net,
           round(coalesce(sum(price), 0) * (100 + tax) * 0.01, 2)::DECIMAL(18, 2) AS line_total,
           count(l.orderid) - count(price) AS unpriced_lines
    FROM shop_orders o LEFT JOIN orderdetail l ON l.orderid = o.orderid
    WHERE netamount IS NOT NULL AND totalamount IS NOT NULL AND tax IS NOT NULL
    GROUP BY o.orderid, netamount, tax, totalamount
)
SELECT orderid, line_net, line_total, (netamount - line_net)::DECIMAL(18, 2) AS net_gap,
       (totalamount - line_total)::DECIMAL(18, 2) AS total_gap, unpriced_lines
FROM totals
WHERE netamount <> line_net OR totalamount <> line_total
