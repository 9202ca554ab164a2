-- The amounts of open carts under their customer's latest promotion.
WITH promos AS (
    SELECT customerid, coalesce(promo, 0)::SMALLINT AS promo
    FROM account_events SEMI JOIN customers USING (customerid)
    WHERE kind = 'promo'
    QUALIFY row_number() OVER (PARTITION BY customerid ORDER BY ts DESC, event_id DESC) = 1
), totals AS (
    SELECT orderid, customerid, promo, tax, count(*) AS line_count,
           sum(if(p.prod_id IS NULL, l.price,
                  round(p.price::DECIMAL(24, 2) * (100 - promo::INT) * quantity * 0.01, 2))) AS net
    FROM promos
    JOIN shop_orders USING (customerid)
    JOIN orderdetail l USING (orderid)
    LEFT JOIN products p ON p.prod_id = l.prod_id
    WHERE status IS NULL
    GROUP BY ALL
)
SELECT orderid, customerid, promo, line_count, net::DECIMAL(18, 2) AS netamount,
       round(net * (100 + tax) * 0.01, 2)::DECIMAL(18, 2) AS totalamount
FROM totals
