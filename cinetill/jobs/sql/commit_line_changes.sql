-- Each line's changes replayed one at a time, and the orders as they stand afterwards.
WITH RECURSIVE changes AS (
    SELECT c.*, row_number() OVER (PARTITION BY orderid, prod_id ORDER BY ts, event_id) AS n,
           coalesce(prod_id IN (SELECT prod_id FROM products), false)
               AND (kind = 'delete' OR coalesce(new_quantity <= stock, true)) AS sound
    FROM (SELECT DISTINCT * FROM order_changes WHERE kind IN ('insert', 'update', 'delete')) c
    LEFT JOIN inventory USING (prod_id)
), states AS (
    SELECT orderid, prod_id, 0::BIGINT AS n, false AS applied, count(stored) AS row_count,
           coalesce(sum(price), 0)::DECIMAL(28, 2) AS price, 0::BIGINT AS added_rows,
           0::DECIMAL(28, 2) AS difference
    FROM changes LEFT JOIN (SELECT *, 1 AS stored FROM orderdetail) USING (orderid, prod_id)
    WHERE changes.n = 1
    GROUP BY orderid, prod_id
    UNION ALL
    SELECT orderid, prod_id, n, allowed, rows_after, price_after, rows_after - row_count,
           price_after - price
    FROM (
        SELECT c.orderid, c.prod_id, c.n, row_count, price,
               sound AND (kind = 'insert') = (row_count = 0) AS allowed,
               if(allowed, if(kind = 'delete', 0, 1), row_count) AS rows_after,
               if(allowed, if(kind = 'delete', 0, coalesce(new_price, 0)), price) AS price_after
        FROM states s JOIN changes c
          ON c.orderid = s.orderid AND c.prod_id IS NOT DISTINCT FROM s.prod_id AND c.n = s.n + 1
    )
), effects AS (
    SELECT orderid, count(*) FILTER (applied) AS applied, count(*) FILTER (NOT applied) AS rejected,
           sum(added_rows) AS added_rows, sum(difference) AS net,
           sum(round(difference * (100 + tax) * 0.01, 2)) AS total
    FROM states JOIN shop_orders USING (orderid)
    WHERE n > 0
    GROUP BY orderid
), stored AS (
    SELECT orderid, count(*) AS row_count, sum(price) AS price FROM orderdetail GROUP BY orderid
)
SELECT orderid, applied, rejected, (netamount + net)::DECIMAL(18, 2) AS netamount,
       (totalamount + if(applied > 0, total, 0))::DECIMAL(18, 2) AS totalamount,
       (coalesce(row_count, 0) + added_rows)::BIGINT AS line_count,
       (coalesce(price, 0) + net)::DECIMAL(28, 2) AS line_net
FROM effects JOIN shop_orders USING (orderid) LEFT JOIN stored USING (orderid)
