-- The 400 newest UK movies as documents, related to each other by comparing all pairs.
WITH chosen AS (
    SELECT * FROM movies
    WHERE regexp_matches(year_text, '^[0-9]{4}')
      AND movieid IN (SELECT movieid
          FROM movie_attributes WHERE kind = 'country' AND attr_value = 'UK')
    ORDER BY year_text DESC, movieid
    LIMIT 400
), genre_lists AS (
    SELECT movieid, list_sort(list(DISTINCT attr_value)) AS genres
    FROM movie_attributes WHERE kind = 'genre' GROUP BY movieid
), names AS (
    SELECT movieid,
           list_sort(list(person_name) FILTER (kind = 'director')) AS directors,
           list_sort(list(person_name) FILTER (kind = 'actor')) AS actors
    FROM credits JOIN people USING (personid) WHERE person_name IS NOT NULL GROUP BY movieid
), docs AS (
    SELECT movieid,
           regexp_extract_all(movietitle, '(?s)^(.*) \([A-Za-z0-9/]+\)$', 1)[1] AS title,
           try_cast(regexp_extract(year_text, '^[0-9]{4}') AS SMALLINT) AS year,
           coalesce(genres, []) AS genres, coalesce(directors, []) AS directors,
           coalesce(actors, []) AS actors
    FROM chosen LEFT JOIN genre_lists USING (movieid) LEFT JOIN names USING (movieid)
), tags AS (
    SELECT movieid, len(genres) AS own, unnest(genres) AS genre FROM docs
), pairs AS (
    SELECT a.movieid, b.movieid AS other, count(*) AS shared, count(*) = a.own AS has_all
    FROM tags a JOIN tags b ON a.genre = b.genre AND a.movieid <> b.movieid
    GROUP BY a.movieid, a.own, b.movieid
    HAVING 2 * count(*) >= a.own
), picked AS (
    SELECT p.movieid, other, has_all, year
    FROM pairs p JOIN docs d ON d.movieid = p.other
    QUALIFY row_number() OVER (
        PARTITION BY p.movieid, has_all ORDER BY shared DESC, year DESC NULLS LAST, other) <= 10
), lists AS (
    SELECT p.movieid, has_all,
           list({title: d.title, year: d.year} ORDER BY d.year DESC NULLS LAST, other) AS entries
    FROM picked p JOIN docs d ON d.movieid = p.other
    GROUP BY p.movieid, has_all
)
SELECT d.*, coalesce(whole.entries, []) AS most_related_movies,
       coalesce(part.entries, []) AS related_movies
FROM docs d
LEFT JOIN lists whole ON whole.movieid = d.movieid AND whole.has_all
LEFT JOIN lists part ON part.movieid = d.movieid AND NOT part.has_all
