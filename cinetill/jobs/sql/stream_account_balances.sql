-- Balances after all events: the last overwrite or the opening balance, plus the top-ups since.
WITH movements AS (
    SELECT customerid, ts, kind, balance AS overwrite, greatest(amount, 0) AS credit,
           count(*) FILTER (kind = 'profile') OVER (
               PARTITION BY customerid ORDER BY ts, event_id
               ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) = 0 AS lasting
    FROM (SELECT DISTINCT * FROM account_events)
    WHERE kind = 'top_up' OR (kind = 'profile' AND balance IS NOT NULL AND loyalty IS NOT NULL)
)
SELECT customerid,
       (coalesce(max(overwrite) FILTER (lasting AND kind = 'profile'), c.balance)
           + coalesce(sum(credit) FILTER (lasting AND kind = 'top_up'), 0))::BIGINT AS balance,
       count(*) AS event_count, max(ts) AS last_ts
FROM movements JOIN customers c USING (customerid)
GROUP BY customerid, c.balance
