-- The UK movies on each of the three showcase shelves.
WITH genre_lists AS (
    SELECT movieid, list_sort(list(DISTINCT attr_value)) AS genres
    FROM movie_attributes WHERE kind = 'genre' GROUP BY movieid
), names AS (
    SELECT movieid, list_sort(list(person_name)) AS actors
    FROM credits JOIN people USING (personid)
    WHERE kind = 'actor' AND person_name IS NOT NULL GROUP BY movieid
), docs AS (
    SELECT movieid,
           regexp_extract_all(movietitle, '(?s)^(.*) \([A-Za-z0-9/]+\)$', 1)[1] AS title,
           try_cast(regexp_extract(year_text, '^[0-9]{4}') AS SMALLINT) AS year,
           coalesce(genres, []) AS genres, coalesce(actors, []) AS actors
    FROM movies LEFT JOIN genre_lists USING (movieid) LEFT JOIN names USING (movieid)
    WHERE movieid
        IN (SELECT movieid FROM movie_attributes WHERE kind = 'country' AND attr_value = 'UK')
)
SELECT 'sci_fi' AS shelf, * FROM docs
WHERE list_contains(genres, 'Sci-Fi') AND year BETWEEN 1994 AND 1998
UNION ALL
SELECT 'drama_the', * FROM docs
WHERE list_contains(genres, 'Drama') AND year = 1998 AND ends_with(title, ', The')
UNION ALL
SELECT 'duo', * FROM docs WHERE list_has_all(actors, ['Quolathar, Ysmerra', 'Drovenix, Talbrin'])
