-- Every booked event with the balance after it; each overwrite starts a new stretch of sums.
WITH events AS (
    SELECT event_id, customerid, ts, kind, c.balance AS opening,
           if(kind = 'profile', e.balance, greatest(amount, 0)) AS amount,
           count(*) FILTER (kind = 'profile') OVER (PARTITION BY customerid ORDER BY ts, event_id)
               AS stretch
    FROM (SELECT DISTINCT * FROM account_events) e JOIN customers c USING (customerid)
    WHERE kind = 'top_up' OR (kind = 'profile' AND e.balance IS NOT NULL AND e.loyalty IS NOT NULL)
), entries AS (
    SELECT *, (if(stretch = 0, opening, 0)
               + sum(amount) OVER (PARTITION BY customerid, stretch ORDER BY ts, event_id))::BIGINT
               AS balance
    FROM events
)
SELECT event_id, customerid, ts, kind, row_number() OVER in_turn AS entry_no,
       balance - coalesce(lag(balance) OVER in_turn, opening) AS delta, balance
FROM entries
WINDOW in_turn AS (PARTITION BY customerid ORDER BY ts, event_id)
