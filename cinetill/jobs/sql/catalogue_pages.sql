-- All movies as listing cards, in pages of 100.
WITH genres AS (
    SELECT movieid, list_sort(list(DISTINCT attr_value)) AS genres
    FROM movie_attributes WHERE kind = 'genre' GROUP BY movieid
), names AS (
    SELECT movieid, list_sort(list(DISTINCT person_name)) AS directors
    FROM credits JOIN people USING (personid)
    WHERE kind = 'director' AND person_name IS NOT NULL GROUP BY movieid
), numbered AS (
    SELECT movieid, movietitle, row_number() OVER (ORDER BY movieid) - 1 AS earlier FROM movies
)
SELECT movieid, earlier // 100 + 1 AS page, (earlier % 100 + 1)::INT AS place, movietitle AS title,
       coalesce(genres, []) AS genres, coalesce(directors, []) AS directors
FROM numbered LEFT JOIN genres USING (movieid) LEFT JOIN names USING (movieid)
