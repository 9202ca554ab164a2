-- The accounts opened by the first valid sign-up of each free username, with seed 0.
WITH accepted AS (
    SELECT event_id, ts, username, email
    FROM account_events ANTI JOIN customers USING (username)
    WHERE kind = 'signup'
      AND regexp_full_match(username, '[A-Za-z0-9]{6,}')
      AND regexp_full_match(email, '\w+@\w+\.[a-z]+')
      AND length(address1) BETWEEN 1 AND 50 AND NOT contains(address1, chr(10))
      AND regexp_full_match(creditcard, '\d{16}')
      AND password = confirmation
    QUALIFY row_number() OVER (PARTITION BY username ORDER BY ts, event_id) = 1
)
SELECT event_id,
       (SELECT coalesce(max(customerid), 0) FROM customers) + row_number() OVER in_turn
           AS customerid,
       (SELECT coalesce(max(orderid), 0)
        FROM (SELECT orderid FROM shop_orders UNION ALL SELECT orderid FROM orderdetail))
           + row_number() OVER in_turn AS cart_orderid,
       username, email, ('0x' || md5('0:' || event_id)[:15])::BIGINT % 101 * 100 AS balance,
       0::BIGINT AS loyalty
FROM accepted
WINDOW in_turn AS (ORDER BY ts, event_id)
