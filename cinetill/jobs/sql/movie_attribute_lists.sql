-- Every movie's genres, and the names of its directors and actors with repeats.
WITH genres AS (
    SELECT movieid, list_sort(list(DISTINCT attr_value)) AS genres
    FROM movie_attributes WHERE kind = 'genre' GROUP BY movieid
), names AS (
    SELECT movieid,
           list_sort(list(person_name) FILTER (kind = 'director')) AS directors,
           list_sort(list(person_name) FILTER (kind = 'actor')) AS actors
    FROM credits JOIN people USING (personid) WHERE person_name IS NOT NULL GROUP BY movieid
)
SELECT movieid, coalesce(genres, []) AS genres, coalesce(directors, []) AS directors,
       coalesce(actors, []) AS actors
FROM movies LEFT JOIN genres USING (movieid) LEFT JOIN names USING (movieid)
