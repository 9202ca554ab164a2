-- The usernames that both a sign-up and an account have.
SELECT username FROM account_events WHERE kind = 'signup' AND username IS NOT NULL
INTERSECT
SELECT username FROM customers
