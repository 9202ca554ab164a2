-- The last status change of each existing order.
SELECT orderid, orderdate, status AS old_status, new_status AS status
FROM order_changes JOIN shop_orders USING (orderid)
WHERE kind = 'status'
QUALIFY row_number() OVER (PARTITION BY orderid ORDER BY ts DESC, event_id DESC) = 1
