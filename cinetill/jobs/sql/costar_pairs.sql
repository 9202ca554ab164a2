-- Actors who share at least two movies, found by pairing all members of every cast.
WITH casts AS (SELECT DISTINCT personid, movieid FROM credits WHERE kind = 'actor')
SELECT a.personid AS actor_a, b.personid AS actor_b, count(*) AS shared_movies,
       min(a.movieid) AS first_movieid
FROM casts a JOIN casts b ON a.movieid = b.movieid AND a.personid < b.personid
GROUP BY ALL
HAVING shared_movies >= 2
