-- The movies with the most units of each genre and year, and their share of the genre's units.
WITH sold AS (
    SELECT year(o.orderdate)::INT AS year, m.movieid, m.movietitle AS film,
           sum(l.quantity)::BIGINT AS sales
    FROM shop_orders o
    JOIN orderdetail l USING (orderid)
    JOIN products p USING (prod_id)
    JOIN movies m USING (movieid)
    WHERE o.status IS NOT NULL AND o.orderdate IS NOT NULL AND l.quantity IS NOT NULL
    GROUP BY ALL
), genres AS (
    SELECT DISTINCT movieid, attr_value AS genre FROM movie_attributes WHERE kind = 'genre'
)
SELECT year, genre, movieid, film, sales, (sum(sales) OVER shelf)::BIGINT AS genre_sales,
       sales / nullif(genre_sales, 0) AS share
FROM sold JOIN genres USING (movieid)
WINDOW shelf AS (PARTITION BY year, genre)
QUALIFY sales = max(sales) OVER shelf
