-- Customers without personal columns, with the balances that seed 0 draws.
SELECT customerid, address1, email, creditcard, username,
       ('0x' || md5('0:' || customerid)[:15])::BIGINT % 101 AS balance, 0::BIGINT AS loyalty,
       NULL::SMALLINT AS promo
FROM customers
