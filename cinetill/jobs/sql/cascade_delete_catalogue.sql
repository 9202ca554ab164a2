-- The rows of each table that deleting the 1940s, one person and one genre removes and leaves.
WITH old_movies AS (
    SELECT movieid FROM movies WHERE starts_with(year_text, '194')
), named AS (
    SELECT personid FROM people WHERE person_name = 'Drovenix, Talbrin'
), marked(table_name, gone) AS (
    SELECT 'movies', movieid IN (FROM old_movies) FROM movies
    UNION ALL
    SELECT 'people', personid IN (FROM named) FROM people
    UNION ALL
    SELECT 'credits', movieid IN (FROM old_movies) OR personid IN (FROM named) FROM credits
    UNION ALL
    SELECT 'movie_attributes',
           movieid IN (FROM old_movies) OR (kind = 'genre' AND attr_value = 'Short')
    FROM movie_attributes
)
SELECT t.table_name, count(m.table_name) AS rows_before, count(*) FILTER (gone) AS deleted,
       rows_before - deleted AS rows_after
FROM (VALUES ('movies'), ('people'), ('credits'), ('movie_attributes')) t(table_name)
LEFT JOIN marked m ON m.table_name = t.table_name
GROUP BY t.table_name
