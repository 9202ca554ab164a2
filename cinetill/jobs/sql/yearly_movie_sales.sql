-- Units of each movie per order year, carts left out.
SELECT year(o.orderdate)::INT AS year, m.movieid, m.movietitle AS film,
       sum(l.quantity)::BIGINT AS sales
FROM shop_orders o
JOIN orderdetail l USING (orderid)
JOIN products p USING (prod_id)
JOIN movies m USING (movieid)
WHERE o.status IS NOT NULL AND year(o.orderdate) BETWEEN 2014 AND 2021 AND l.quantity IS NOT NULL
GROUP BY ALL
