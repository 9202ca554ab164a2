-- Orders per month and status after all status changes, with the cities of VISA holders.
WITH latest AS (
    SELECT orderid, new_status, true AS changed
    FROM order_changes WHERE kind = 'status'
    QUALIFY row_number() OVER (PARTITION BY orderid ORDER BY ts DESC, event_id DESC) = 1
), refreshed AS (
    SELECT strftime(orderdate, '%Y%m') AS order_month, customerid, o.status AS old_status,
           if(changed, new_status, o.status) AS status
    FROM shop_orders o LEFT JOIN latest USING (orderid)
)
SELECT order_month, status, count(*) AS order_count,
       count(*) FILTER (status IS DISTINCT FROM old_status) AS moved_in,
       count(DISTINCT city) FILTER (creditcardtype = 'VISA') AS cities
FROM refreshed LEFT JOIN customers USING (customerid)
GROUP BY order_month, status
