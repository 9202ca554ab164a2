-- Order amounts after all line changes that pass the stock check.
WITH changes AS (
    SELECT orderid, (coalesce(new_price, 0) - coalesce(old_price, 0))::DECIMAL(24, 2) AS difference,
           coalesce(kind <> 'delete' AND new_quantity > stock, false) AS refused
    FROM (SELECT DISTINCT * FROM order_changes) LEFT JOIN inventory USING (prod_id)
    WHERE kind IN ('insert', 'update', 'delete')
), moves AS (
    SELECT orderid, netamount, totalamount,
           sum(difference) FILTER (NOT refused) AS net,
           sum(round(difference * (100 + tax) * 0.01, 2)) FILTER (NOT refused) AS total,
           count(*) FILTER (NOT refused) AS applied, count(*) FILTER (refused) AS rejected
    FROM changes JOIN shop_orders USING (orderid)
    GROUP BY ALL
)
SELECT orderid, (netamount + if(applied = 0, 0, net))::DECIMAL(18, 2) AS netamount,
       (totalamount + if(applied = 0, 0, total))::DECIMAL(18, 2) AS totalamount, applied, rejected
FROM moves
