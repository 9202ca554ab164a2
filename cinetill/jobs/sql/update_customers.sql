-- Each customer's profile after their last complete change.
WITH versions AS (
    SELECT customerid, address1, email, creditcard, username, balance, loyalty, event_id, ts
    FROM account_events SEMI JOIN customers USING (customerid)
    WHERE kind = 'profile' AND balance IS NOT NULL AND loyalty IS NOT NULL
    UNION ALL
    SELECT customerid, address1, email, creditcard, username, balance, loyalty, NULL, NULL
    FROM customers
)
SELECT * EXCLUDE (ts) FROM versions
QUALIFY row_number() OVER (PARTITION BY customerid ORDER BY ts DESC NULLS LAST, event_id DESC) = 1
