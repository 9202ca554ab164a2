-- The movies of 1949.
SELECT movieid, movietitle FROM movies WHERE year_text = '1949'
