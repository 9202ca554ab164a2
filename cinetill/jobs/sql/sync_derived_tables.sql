-- What new statuses, closed accounts and new carts do to each month and each card type.
WITH latest AS (
    SELECT orderid, new_status, true AS changed
    FROM order_changes WHERE kind = 'status'
    QUALIFY row_number() OVER (PARTITION BY orderid ORDER BY ts DESC, event_id DESC) = 1
), accounts AS (
    SELECT customerid, creditcardtype,
           coalesce(customerid IN (SELECT customerid FROM account_events WHERE kind = 'close'), false)
               AS closed
    FROM customers
), placed AS (
    SELECT strftime(orderdate, '%Y%m') AS part, customerid, coalesce(closed, false) AS gone,
           status AS old_status, if(changed, new_status, status) AS last_status
    FROM shop_orders LEFT JOIN latest USING (orderid) LEFT JOIN accounts USING (customerid)
), fates(table_name, part, is_new, differs, gone, is_cart) AS (
    SELECT 'shop_orders', part, false, last_status IS DISTINCT FROM old_status, gone,
           last_status IS NULL
    FROM placed
    UNION ALL
    SELECT 'shop_orders', '202112', true, false, false, true
    FROM accounts ANTI JOIN (FROM placed WHERE last_status IS NULL) USING (customerid)
    WHERE NOT closed
    UNION ALL
    SELECT 'customers', creditcardtype, false, false, closed, false FROM accounts
)
SELECT table_name, part, count(*) FILTER (is_new) AS inserted,
       count(*) FILTER (differs AND NOT gone) AS updated, count(*) FILTER (gone) AS deleted,
       count(*) FILTER (NOT gone) AS row_count, count(*) FILTER (is_cart AND NOT gone) AS open_carts
FROM fates
GROUP BY table_name, part
