-- Order amounts, worked out where either is missing from merged lines at historical prices.
WITH merged AS (
    SELECT orderid, prod_id, (sum(price) * 100)::HUGEINT AS cents, count(price) AS prices,
           sum(quantity)::BIGINT AS quantity
    FROM orderdetail GROUP BY ALL
), totals AS (
    SELECT o.orderid, netamount, tax, totalamount, count(l.prod_id) AS line_count,
           sum(if(p.prod_id IS NULL,
                  sign(cents) * ((2 * abs(cents) + prices) // (2 * prices))::BIGINT * 0.01,
                  quantity * round((p.price / pow(1.02, 2021 - year(orderdate)))::DECIMAL(24, 11),
                      2)
           )) AS net,
           line_count > 0 AND (netamount IS NULL OR totalamount IS NULL) AS filled
    FROM shop_orders o
    LEFT JOIN merged l ON l.orderid = o.orderid
    LEFT JOIN products p ON p.prod_id = l.prod_id
    GROUP BY o.orderid, netamount, tax, totalamount
)
SELECT orderid, line_count, if(filled, net, netamount)::DECIMAL(18, 2) AS netamount,
       if(filled, round(net * (100 + tax) * 0.01, 2), totalamount)::DECIMAL(18, 2) AS totalamount,
       filled
FROM totals
