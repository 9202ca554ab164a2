-- All order lines after the last accepted change to each order and product.
WITH deciding AS (
    SELECT c.*
    FROM order_changes c LEFT JOIN inventory i USING (prod_id)
    WHERE kind IN ('insert', 'update', 'delete') AND c.prod_id IS NOT NULL
      AND (kind = 'delete' OR (new_quantity > stock) IS NOT TRUE)
    QUALIFY row_number() OVER (PARTITION BY orderid, c.prod_id ORDER BY ts DESC, event_id DESC) = 1
)
SELECT orderid, prod_id, new_price AS price, new_quantity AS quantity, event_id
FROM deciding WHERE kind != 'delete'
UNION ALL
SELECT orderid, prod_id, price, quantity, NULL
FROM orderdetail ANTI JOIN deciding USING (orderid, prod_id)
