-- The profiles of customers who logged in, and of those whose username a sign-up asked for.
SELECT 'id' AS matched_by, customerid, address1, email, creditcard, username, balance, loyalty
FROM customers WHERE customerid IN (SELECT customerid FROM store_requests WHERE kind = 'login')
UNION ALL
SELECT 'username', customerid, address1, email, creditcard, username, balance, loyalty
FROM customers WHERE username IN (SELECT username FROM account_events WHERE kind = 'signup')
