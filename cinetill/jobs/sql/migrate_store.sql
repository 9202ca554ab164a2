-- The rows and amounts of the fourteen clean tables.
WITH kept_orders AS (
    SELECT * FROM shop_orders
    WHERE customerid IS NULL OR customerid IN (SELECT customerid FROM customers)
), kept_lines AS (
    SELECT orderid,
           sum(quantity)::BIGINT
               * round((p.price / pow(1.02, 2021 - year(orderdate)))::DECIMAL(24, 11), 2) AS price
    FROM orderdetail JOIN kept_orders USING (orderid) JOIN products p USING (prod_id)
    GROUP BY orderid, prod_id, orderdate, p.price
), amounts AS (
    SELECT if(count(l.orderid) > 0 AND (netamount IS NULL OR totalamount IS NULL), sum(price),
           netamount)
               AS net
    FROM kept_orders o LEFT JOIN kept_lines l ON l.orderid = o.orderid
    GROUP BY o.orderid, netamount, totalamount
), kinds(kind, dimension, bridge) AS (
    VALUES ('genre', 'genres', 'genremovies'), ('language', 'languages', 'languagemovies'),
           ('country', 'countries', 'countrymovies')
), links AS (
    SELECT DISTINCT kind, movieid, attr_value FROM movie_attributes JOIN movies USING (movieid)
)
SELECT 'shop_orders' AS table_name, count(*) AS row_count, sum(net)::DECIMAL(28, 2) AS amount
FROM amounts
UNION ALL SELECT 'orderdetail', count(*), sum(price)::DECIMAL(28, 2) FROM kept_lines
UNION ALL SELECT 'customers', count(*), NULL FROM customers
UNION ALL SELECT 'products', count(*), NULL FROM products
UNION ALL SELECT 'movies', count(*), NULL FROM movies
UNION ALL SELECT 'people', count(*), NULL FROM people
UNION ALL SELECT 'inventory', count(*), NULL FROM inventory JOIN products USING (prod_id)
UNION ALL SELECT 'credits', count(DISTINCT (kind, personid, movieid)), NULL
          FROM credits JOIN movies USING (movieid) JOIN people USING (personid)
UNION ALL SELECT dimension, count(DISTINCT attr_value), NULL
          FROM kinds LEFT JOIN links USING (kind) GROUP BY dimension
UNION ALL SELECT bridge, count(movieid), NULL
FROM kinds LEFT JOIN links USING (kind) GROUP BY bridge
