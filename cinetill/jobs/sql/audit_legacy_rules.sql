-- The customers, orders and products for which the older books' arithmetic gives another amount.
WITH carts AS (
    SELECT customerid, totalamount::DECIMAL(30, 2) AS total
    FROM shop_orders WHERE status IS NULL
    QUALIFY row_number() OVER (PARTITION BY customerid ORDER BY orderid) = 1
), promos AS (
    SELECT customerid, promo::INT AS promo
    FROM account_events SEMI JOIN customers USING (customerid)
    WHERE kind = 'promo'
    QUALIFY row_number() OVER (PARTITION BY customerid ORDER BY ts DESC, event_id DESC) = 1
), promoted AS (
    SELECT orderid, status, promo, l.price AS stored, p.price::DECIMAL(36, 2) * quantity AS listed
    FROM shop_orders
    JOIN promos USING (customerid)
    JOIN orderdetail l USING (orderid)
    JOIN products p USING (prod_id)
), amounts(rule, subject_id, intended, legacy) AS (
    SELECT 'debit', customerid, balance - 100 * total, round(balance - 101 * total)::DECIMAL(38, 2)
    FROM customers JOIN carts USING (customerid) WHERE balance >= 100 * total
    UNION ALL
    SELECT 'promo', orderid,
           sum(if(status IS NULL, round(listed * (100 - coalesce(promo, 0)) * 0.01, 2), stored)),
           sum(listed * (1 - promo))
    FROM promoted GROUP BY orderid
    UNION ALL
    SELECT 'guest_price', prod_id, price, trunc(price) FROM products
)
SELECT rule, subject_id, intended::DECIMAL(38, 2) AS intended, legacy::DECIMAL(38, 2) AS legacy
FROM amounts
WHERE intended IS DISTINCT FROM legacy
