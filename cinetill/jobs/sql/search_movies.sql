-- The hits of each search request, found by trying every text on every title.
WITH searches AS (
    SELECT DISTINCT event_id, lower(coalesce(search_text, '')) AS pattern,
           CASE WHEN len(genres) > 0 THEN genres ELSE ['%'] END AS wanted
    FROM store_requests WHERE kind = 'search'
), by_title AS (
    SELECT pattern, movieid
    FROM (SELECT DISTINCT pattern FROM searches),
         (SELECT movieid, lower(movietitle) AS title FROM movies)
    WHERE title LIKE '%' || pattern || '%'
), by_genre AS (
    SELECT DISTINCT wanted, movieid
    FROM (SELECT DISTINCT wanted, unnest(wanted) AS genre_pattern FROM searches), movie_attributes
    WHERE kind = 'genre' AND attr_value LIKE genre_pattern
), answers AS (
    SELECT pattern, wanted, count(*) AS hits, min(movieid) AS first_movieid
    FROM (SELECT DISTINCT pattern, wanted FROM searches)
    JOIN by_title USING (pattern)
    JOIN by_genre USING (wanted, movieid)
    GROUP BY ALL
)
SELECT event_id, coalesce(hits, 0) AS hits, first_movieid
FROM searches LEFT JOIN answers USING (pattern, wanted)
