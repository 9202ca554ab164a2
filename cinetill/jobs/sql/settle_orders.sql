-- The outcome of each checkout request, settling them one at a time.
WITH RECURSIVE carts AS (
    SELECT customerid, orderid, totalamount, (totalamount * 100)::BIGINT AS cost, balance, loyalty
    FROM shop_orders JOIN customers USING (customerid)
    WHERE status IS NULL
    QUALIFY orderid = min(orderid) OVER (PARTITION BY customerid)
), claims AS MATERIALIZED (
    SELECT orderid, prod_id, stock, sum(quantity) AS quantity
    FROM carts JOIN orderdetail USING (orderid) JOIN inventory USING (prod_id)
    WHERE quantity > 0
    GROUP BY ALL
), requests AS (
    SELECT event_id, ts, carts.*, coalesce(pay_method = 'use_points', false) AS points,
           CASE WHEN orderid IS NULL THEN 'no_cart'
                WHEN orderid NOT IN (SELECT orderid FROM claims) THEN 'empty'
                WHEN coalesce(cost > if(points, loyalty, balance), true) THEN 'no_funds' END
                    AS reason
    FROM (SELECT DISTINCT * FROM store_requests WHERE kind = 'checkout') r
    LEFT JOIN carts ON carts.customerid = r.customerid
), queue AS MATERIALIZED (
    SELECT event_id, ts, orderid, row_number() OVER (ORDER BY ts, event_id) AS step
    FROM requests WHERE reason IS NULL
), decided(step, orderid, paid) USING KEY (step) AS (
    SELECT 0::BIGINT, NULL::BIGINT, false
    UNION ALL
    SELECT step, orderid, bool_and(fits)
    FROM (
        SELECT q.step, q.orderid,
               coalesce(c.quantity + coalesce(sum(sold.quantity), 0) <= c.stock, true)
                   AND count(*) FILTER (sold.orderid = q.orderid) = 0 AS fits
        FROM decided d
        JOIN queue q ON q.step = d.step + 1
        JOIN claims c ON c.orderid = q.orderid
        LEFT JOIN (
            SELECT orderid, prod_id, quantity
            FROM recurring.decided JOIN claims USING (orderid) WHERE paid
        ) sold ON sold.prod_id = c.prod_id
        GROUP BY q.step, q.orderid, c.prod_id, c.quantity, c.stock
    )
    GROUP BY step, orderid
), payments AS (
    SELECT q.orderid, q.ts AS paid_ts, q.event_id AS paid_by
    FROM decided JOIN queue q USING (step) WHERE paid
)
SELECT event_id, orderid,
       CASE WHEN event_id = paid_by THEN 'paid'
            WHEN ts > paid_ts OR (ts = paid_ts AND event_id > paid_by) THEN 'empty'
            ELSE coalesce(reason, 'no_stock') END AS outcome,
       CASE WHEN event_id = paid_by THEN balance - if(points, 0, cost) END AS balance,
       CASE WHEN event_id = paid_by
            THEN loyalty - if(points, cost, 0) + floor(5 * totalamount + 0.5)::BIGINT END AS loyalty
FROM requests LEFT JOIN payments USING (orderid)
