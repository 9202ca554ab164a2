-- The lines of each guest's cart, with nothing due for products under an alert.
WITH edits AS (
    SELECT session_id, prod_id, if(kind = 'add', 1, greatest(quantity, 0)) AS units,
           count(*) FILTER (kind = 'set') OVER (
               PARTITION BY session_id, prod_id ORDER BY ts, event_id
               ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS later_sets
    FROM (SELECT DISTINCT * FROM store_requests) LEFT JOIN inventory USING (prod_id)
    WHERE customerid IS NULL AND prod_id IS NOT NULL AND coalesce(ts < empty_date, true)
      AND (kind = 'add' OR (kind = 'set' AND quantity IS NOT NULL))
), items AS (
    SELECT session_id, prod_id, sum(units)::BIGINT AS quantity
    FROM edits WHERE later_sets = 0 GROUP BY ALL HAVING quantity > 0
)
SELECT session_id, prod_id, movietitle, description, price AS unit_price, stock, quantity,
       if(empty_date IS NULL, coalesce(quantity * price, 0), 0)::DECIMAL(18, 2) AS amount
FROM items
JOIN products USING (prod_id)
LEFT JOIN inventory USING (prod_id)
LEFT JOIN movies USING (movieid)
