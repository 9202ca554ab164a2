-- Each value's links before and after the movies of the 1940s and three values are deleted.
WITH links AS (
    SELECT DISTINCT kind, attr_value, movieid, movies.movieid IS NOT NULL AS known,
           coalesce(starts_with(year_text, '194'), false) AS movie_gone,
           (kind, attr_value) NOT IN (('genre', 'Short'), ('language', 'Lumnixese'), ('country', 'UK'))
               AS kept
    FROM movie_attributes LEFT JOIN movies USING (movieid)
    WHERE kind IN ('genre', 'language', 'country')
), judged AS (
    SELECT *, bool_or(kept) OVER (PARTITION BY kind, movieid) AS has_one_left FROM links
)
SELECT kind, attr_value, kept, count(*) AS links_before,
       count(*) FILTER (kept AND NOT movie_gone) AS links_after,
       count(*) FILTER (kept AND NOT known) AS orphan_links,
       count(*) FILTER (known AND NOT movie_gone AND NOT has_one_left) AS stripped_movies
FROM judged
GROUP BY kind, attr_value, kept
