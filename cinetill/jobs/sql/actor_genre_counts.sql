-- The actors with more than four movies in a genre.
SELECT attr_value AS genre, personid AS actorid, person_name AS actor,
       count(DISTINCT movieid) AS num
FROM credits c
JOIN people USING (personid)
JOIN movies USING (movieid)
JOIN movie_attributes a USING (movieid)
WHERE c.kind = 'actor' AND a.kind = 'genre'
GROUP BY ALL
HAVING num > 4
