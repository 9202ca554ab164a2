-- The ten newest movies with all of a movie's genres, found by comparing all pairs of movies.
WITH genres AS (
    SELECT movieid, attr_value, count(*) OVER (PARTITION BY movieid) AS own,
           try_cast(regexp_extract(any_value(year_text), '^[0-9]{4}') AS SMALLINT) AS year
    FROM movie_attributes JOIN movies USING (movieid) WHERE kind = 'genre'
    GROUP BY movieid, attr_value
), pairs AS (
    SELECT a.movieid, b.movieid AS related_movieid, b.year AS related_year
    FROM genres a JOIN genres b ON a.attr_value = b.attr_value AND a.movieid <> b.movieid
    GROUP BY a.movieid, a.own, b.movieid, b.year
    HAVING count(*) = a.own
)
SELECT movieid,
       (row_number() OVER (
           PARTITION BY movieid
           ORDER BY related_year DESC NULLS LAST, related_movieid))::INT AS place,
       related_movieid, related_year
FROM pairs
QUALIFY place <= 10
