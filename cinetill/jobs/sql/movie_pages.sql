-- The page of each movie with a genre whose products storefront requests name.
WITH genres AS (
    SELECT movieid, list_sort(list(DISTINCT attr_value)) AS genres
    FROM movie_attributes WHERE kind = 'genre' GROUP BY movieid
), directors AS (
    SELECT movieid, list_sort(list(DISTINCT person_name)) AS directors
    FROM credits JOIN people USING (personid)
    WHERE kind = 'director' AND person_name IS NOT NULL GROUP BY movieid
), editions AS (
    SELECT movieid,
           list(struct_pack(prod_id, description, price, stock) ORDER BY prod_id) AS editions
    FROM products JOIN inventory USING (prod_id) GROUP BY movieid
)
SELECT movieid, movietitle AS title, year_text, g.genres,
       coalesce(d.directors, []) AS directors, coalesce(e.editions, []) AS editions
FROM movies
JOIN genres g USING (movieid)
LEFT JOIN directors d USING (movieid)
LEFT JOIN editions e USING (movieid)
WHERE movieid IN (SELECT movieid FROM products SEMI JOIN store_requests USING (prod_id))
