-- The stored status and every change to another one, each lasting until the next.
WITH statuses AS (
    SELECT orderid, NULL::TIMESTAMP AS ts, NULL::BIGINT AS event_id, status FROM shop_orders
    UNION
    SELECT orderid, ts, event_id, new_status
    FROM order_changes SEMI JOIN shop_orders USING (orderid) WHERE kind = 'status'
), starts AS (
    FROM statuses
    QUALIFY ts IS NULL
         OR status IS DISTINCT FROM
            lag(status) OVER (PARTITION BY orderid ORDER BY ts NULLS FIRST, event_id)
), spells AS (
    SELECT orderid, row_number() OVER in_turn AS spell_no, status, ts AS valid_from,
           lead(ts) OVER in_turn AS valid_to
    FROM starts
    WINDOW in_turn AS (PARTITION BY orderid ORDER BY ts NULLS FIRST, event_id)
)
SELECT *, (epoch_us(valid_to) - epoch_us(valid_from)) // 1000000 AS seconds FROM spells
