-- The movies with the most units of every year.
WITH sold AS (
    SELECT year(o.orderdate)::INT AS year, m.movieid, m.movietitle AS film,
           sum(l.quantity)::BIGINT AS sales
    FROM shop_orders o
    JOIN orderdetail l USING (orderid)
    JOIN products p USING (prod_id)
    JOIN movies m USING (movieid)
    WHERE o.status IS NOT NULL AND o.orderdate IS NOT NULL
    GROUP BY ALL
)
SELECT * FROM sold QUALIFY sales = max(sales) OVER (PARTITION BY year)
