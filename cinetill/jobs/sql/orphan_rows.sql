-- The ids that foreign keys hold and their parent tables lack.
WITH orphans(child_column, missing_id) AS (
    SELECT 'shop_orders.customerid', customerid
    FROM shop_orders ANTI JOIN customers USING (customerid)
    UNION ALL SELECT 'orderdetail.orderid', orderid
    FROM orderdetail ANTI JOIN shop_orders USING (orderid)
    UNION ALL SELECT 'orderdetail.prod_id', prod_id
    FROM orderdetail ANTI JOIN products USING (prod_id)
    UNION ALL SELECT 'inventory.prod_id', prod_id FROM inventory ANTI JOIN products USING (prod_id)
    UNION ALL SELECT 'products.movieid', movieid FROM products ANTI JOIN movies USING (movieid)
    UNION ALL SELECT 'credits.movieid', movieid FROM credits ANTI JOIN movies USING (movieid)
    UNION ALL SELECT 'credits.personid', personid FROM credits ANTI JOIN people USING (personid)
    UNION ALL SELECT 'movie_attributes.movieid', movieid
    FROM movie_attributes ANTI JOIN movies USING (movieid)
)
SELECT child_column, missing_id, count(*) AS row_count
FROM orphans WHERE missing_id IS NOT NULL GROUP BY ALL
