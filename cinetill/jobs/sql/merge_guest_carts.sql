-- The guest cart lines that are written to saved carts at login.
WITH logins AS (
    SELECT session_id, customerid, {ts: ts, id: event_id} AS turn
    FROM store_requests WHERE kind = 'login' AND customerid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY ts, event_id) = 1
), edits AS (
    SELECT session_id, prod_id, if(kind = 'add', 1, greatest(quantity, 0)) AS units,
           count(*) FILTER (kind = 'set') OVER (
               PARTITION BY session_id, prod_id ORDER BY ts, event_id
               ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS later_sets
    FROM (SELECT DISTINCT * FROM store_requests WHERE customerid IS NULL)
    JOIN logins USING (session_id)
    LEFT JOIN inventory USING (prod_id)
    WHERE {ts: ts, id: event_id} < turn AND coalesce(ts < empty_date, true)
      AND (kind = 'add' OR (kind = 'set' AND quantity IS NOT NULL))
), items AS (
    SELECT session_id, prod_id, sum(units)::BIGINT AS quantity
    FROM edits WHERE later_sets = 0 GROUP BY ALL HAVING quantity > 0
), carts AS (
    SELECT customerid, min(orderid) AS orderid
    FROM shop_orders WHERE status IS NULL GROUP BY customerid
)
SELECT c.orderid, i.prod_id, session_id, quantity, (quantity * price)::DECIMAL(18, 2) AS price,
       NOT EXISTS (FROM orderdetail l WHERE l.orderid = c.orderid AND l.prod_id = i.prod_id)
           AS inserted
FROM items i
JOIN logins USING (session_id)
JOIN carts c USING (customerid)
JOIN products USING (prod_id)
LEFT JOIN inventory USING (prod_id)
WHERE coalesce(quantity <= stock, true)
QUALIFY row_number() OVER (PARTITION BY c.orderid, i.prod_id ORDER BY turn DESC) = 1
