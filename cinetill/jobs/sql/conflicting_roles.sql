-- Actors with several character names in one movie.
SELECT personid, movieid, count(DISTINCT character_name) AS characters
FROM credits WHERE kind = 'actor'
GROUP BY ALL
HAVING characters > 1
