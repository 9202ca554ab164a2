-- Cart lines after stepping through their edits one at a time.
WITH RECURSIVE carts AS (
    SELECT customerid, min(orderid) AS orderid
    FROM shop_orders WHERE status IS NULL GROUP BY customerid
), edits AS (
    SELECT orderid, prod_id, kind, quantity AS asked, stock,
           row_number() OVER (PARTITION BY orderid, prod_id ORDER BY ts, event_id) AS step
    FROM (SELECT DISTINCT * FROM store_requests)
    JOIN carts USING (customerid)
    JOIN products USING (prod_id)
    LEFT JOIN inventory USING (prod_id)
    WHERE kind = 'add' OR (kind = 'set' AND quantity >= 0)
), states(orderid, prod_id, step, quantity, rejected) AS (
    SELECT orderid, prod_id, 0::BIGINT, coalesce(sum(quantity) FILTER (quantity > 0), 0)::BIGINT,
           0::BIGINT
    FROM edits LEFT JOIN orderdetail USING (orderid, prod_id)
    WHERE step = 1
    GROUP BY orderid, prod_id
    UNION ALL
    SELECT orderid, prod_id, step, if(wanted > 0 AND wanted > stock, quantity, wanted),
           rejected + if(wanted > 0 AND wanted > stock, 1, 0)
    FROM (
        SELECT e.*, s.quantity, s.rejected,
               CASE WHEN kind = 'add' THEN s.quantity + 1 WHEN s.quantity > 0 THEN asked ELSE 0 END
                   AS wanted
        FROM states s
        JOIN edits e ON e.orderid = s.orderid AND e.prod_id = s.prod_id AND e.step = s.step + 1
    )
)
SELECT orderid, prod_id, quantity, (quantity * price)::DECIMAL(18, 2) AS price, rejected
FROM states JOIN products USING (prod_id)
QUALIFY step = max(step) OVER (PARTITION BY orderid, prod_id)
