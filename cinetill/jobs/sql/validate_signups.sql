-- The first rule that each sign-up breaks.
WITH forms AS (
    SELECT DISTINCT event_id, ts, username,
           regexp_full_match(username, '[A-Za-z0-9]{6,}') IS TRUE AS named,
           CASE WHEN regexp_full_match(email, '\w+@\w+\.[a-z]+') IS NOT TRUE THEN 'email'
                WHEN (length(address1) BETWEEN 1 AND 50 AND NOT contains(address1, chr(10)))
                    IS NOT TRUE
                    THEN 'address'
                WHEN regexp_full_match(creditcard, '\d{16}') IS NOT TRUE THEN 'card'
                WHEN (password = confirmation) IS NOT TRUE THEN 'password' END AS fault
    FROM account_events WHERE kind = 'signup'
), decided AS (
    SELECT event_id, username,
           CASE WHEN NOT named THEN 'username'
                WHEN username IN (SELECT username FROM customers) THEN 'taken'
                WHEN count(*) FILTER (fault IS NULL) OVER earlier > 0 THEN 'taken'
                ELSE fault END AS reason
    FROM forms
    WINDOW earlier AS (
        PARTITION BY username ORDER BY ts, event_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT event_id, username, reason IS NULL AS valid, reason FROM decided
