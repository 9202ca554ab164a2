-- Balances after all positive top-ups.
WITH top_ups AS (
    SELECT DISTINCT event_id, customerid, amount
    FROM account_events WHERE kind = 'top_up' AND amount > 0
)
SELECT customerid, coalesce(sum(amount), 0)::BIGINT AS added, c.balance + added AS balance
FROM customers c LEFT JOIN top_ups USING (customerid)
GROUP BY customerid, c.balance
