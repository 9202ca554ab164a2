-- The 400 newest movies of each country, by the text of their year.
WITH countries AS (
    SELECT DISTINCT movieid, attr_value AS country FROM movie_attributes WHERE kind = 'country'
)
SELECT country,
       (row_number() OVER (PARTITION BY country ORDER BY year_text DESC, movieid))::INT AS place,
       movieid, movietitle, year_text
FROM countries JOIN movies USING (movieid)
WHERE regexp_matches(year_text, '^[0-9]{4}')
QUALIFY place <= 400
