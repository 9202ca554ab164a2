-- For each movie with an "a" in its title: years as best seller, and drama regulars it launched.
WITH sold AS (
    SELECT year(orderdate) AS year, movieid, sum(quantity) AS sales
    FROM shop_orders JOIN orderdetail USING (orderid) JOIN products USING (prod_id)
    JOIN movies USING (movieid)
    WHERE status IS NOT NULL AND year(orderdate) BETWEEN 2014 AND 2021
    GROUP BY ALL
), wins AS (
    SELECT movieid FROM sold QUALIFY sales = max(sales) OVER (PARTITION BY year)
), roles AS (
    SELECT DISTINCT personid, movieid,
           try_cast(regexp_extract(year_text, '^[0-9]{4}') AS INT) AS year
    FROM credits c
    JOIN people USING (personid)
    JOIN movies USING (movieid)
    JOIN movie_attributes a USING (movieid)
    WHERE c.kind = 'actor' AND a.kind = 'genre' AND attr_value = 'Drama'
), debuts AS (
    SELECT movieid FROM roles
    WINDOW career AS (PARTITION BY personid)
    QUALIFY count(*) OVER career > 4 AND year = min(year) OVER career
), directed_debuts AS (
    SELECT movieid FROM debuts
    WHERE movieid
        IN (SELECT movieid FROM credits JOIN people USING (personid) WHERE kind = 'director')
)
SELECT movieid, movietitle,
       (SELECT count(*) FROM wins w WHERE w.movieid = m.movieid) AS years_won,
       (SELECT count(*) FROM directed_debuts d WHERE d.movieid = m.movieid) AS debut_actors
FROM movies m
WHERE regexp_matches(movietitle, '[aA]')
  AND movieid IN (SELECT movieid FROM movie_attributes WHERE kind = 'genre')
