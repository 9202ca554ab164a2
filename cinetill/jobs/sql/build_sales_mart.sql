-- A cube over months and countries, once for all genres together and once for each.
WITH sales AS (
    SELECT orderid, customerid, strftime(orderdate, '%Y%m') AS order_month, country, movieid,
           quantity, orderdetail.price
    FROM orderdetail JOIN shop_orders USING (orderid)
    LEFT JOIN customers USING (customerid) LEFT JOIN products USING (prod_id)
    WHERE quantity > 0 AND status IS NOT NULL AND orderdate IS NOT NULL
), genres AS (
    SELECT DISTINCT movieid, attr_value AS genre FROM movie_attributes WHERE kind = 'genre'
), counted AS (
    SELECT *, NULL AS genre, '-' AS letter FROM sales
    UNION ALL BY NAME
    SELECT *, 'g' AS letter FROM sales LEFT JOIN genres USING (movieid)
)
SELECT if(grouping(order_month) = 1, '-', 'm') || if(grouping(country) = 1, '-', 'c') || letter
           AS grain,
       order_month, country, genre, count(*) AS line_count,
       count(*) FILTER (price IS NULL) AS unpriced_lines, sum(quantity)::BIGINT AS units,
       coalesce(sum(price), 0)::DECIMAL(28, 2) AS revenue, count(DISTINCT orderid) AS order_count,
       count(DISTINCT customerid) AS buyers
FROM counted
GROUP BY letter, genre, CUBE (order_month, country)
