-- The stock records and lines that go with each ex-rental product, unless an alert blocks it.
SELECT p.prod_id, empty_date IS NOT NULL AS blocked,
       (i.prod_id IS NOT NULL AND NOT blocked)::BIGINT AS inventory_deleted,
       if(blocked, 0, (SELECT count(*) FROM orderdetail l WHERE l.prod_id = p.prod_id))
           AS lines_deleted
FROM products p LEFT JOIN inventory i ON i.prod_id = p.prod_id
WHERE description = 'Ex-rental'
