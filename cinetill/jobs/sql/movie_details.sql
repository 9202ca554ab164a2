-- The movies that have a genre, with their distinct genres and directors.
WITH genres AS (
    SELECT movieid, list_sort(list(DISTINCT attr_value)) AS genres
    FROM movie_attributes WHERE kind = 'genre' GROUP BY movieid
), names AS (
    SELECT movieid, list_sort(list(DISTINCT person_name)) AS directors
    FROM credits JOIN people USING (personid)
    WHERE kind = 'director' AND person_name IS NOT NULL GROUP BY movieid
)
SELECT movieid, movietitle AS title, year_text, genres, coalesce(directors, []) AS directors
FROM movies JOIN genres USING (movieid) LEFT JOIN names USING (movieid)
