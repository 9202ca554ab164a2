-- Each movie's ten most frequent companions, found by pairing all movies of every order.
WITH baskets AS (
    SELECT DISTINCT orderid, movieid
    FROM shop_orders JOIN orderdetail USING (orderid) JOIN products USING (prod_id)
    WHERE status IS NOT NULL AND quantity > 0 AND movieid IS NOT NULL
), pairs AS (
    SELECT a.movieid, b.movieid AS other_movieid, count(*) AS shared_orders
    FROM baskets a JOIN baskets b ON a.orderid = b.orderid AND a.movieid <> b.movieid
    GROUP BY ALL
)
SELECT movieid,
       (row_number() OVER (PARTITION BY movieid ORDER BY shared_orders DESC, other_movieid))::INT
           AS place,
       other_movieid, shared_orders
FROM pairs
QUALIFY place <= 10
