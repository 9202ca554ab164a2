-- Sessions cut at pauses of over 30 minutes, with how far each visit got.
WITH events AS (
    SELECT *, row_number() OVER in_order AS n,
           coalesce(ts > lag(ts) OVER in_order + INTERVAL 30 MINUTE, true) AS starts
    FROM (SELECT DISTINCT session_id, ts, event_id, kind, customerid FROM store_requests)
    WINDOW in_order AS (PARTITION BY session_id ORDER BY ts, event_id)
), numbered AS (
    SELECT *, (sum(starts::INT) OVER (PARTITION BY session_id ORDER BY n))::BIGINT AS visit_no
    FROM events
), marked AS (
    SELECT *, min(if(kind = 'search', n, NULL)) OVER visit AS first_search,
           max(if(kind = 'checkout', n, 0)) OVER visit AS last_checkout
    FROM numbered
    WINDOW visit AS (PARTITION BY session_id, visit_no)
)
SELECT session_id, visit_no, min(ts) AS started, max(ts) AS ended, count(*) AS requests,
       arg_max(customerid, n) FILTER (customerid IS NOT NULL) AS customerid,
       count(*) FILTER (kind = 'add' AND n > first_search AND n < last_checkout) > 0
           AS search_to_checkout,
       bool_or(kind = 'add' AND n > last_checkout) AS abandoned
FROM marked
GROUP BY session_id, visit_no
