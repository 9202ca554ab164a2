-- Groups of accounts, found by following every chain of shared cards and emails.
WITH RECURSIVE holders AS (
    SELECT customerid, 'card ' || creditcard AS identifier
    FROM customers WHERE trim(creditcard, '0') <> ''
    UNION ALL
    SELECT customerid,
           'email ' || translate(email, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
    FROM customers WHERE email <> ''
), reached(customerid, other) AS (
    SELECT customerid, customerid FROM customers
    UNION
    SELECT r.customerid, b.customerid
    FROM reached r JOIN holders a ON a.customerid = r.other JOIN holders b USING (identifier)
)
SELECT customerid, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY customerid
