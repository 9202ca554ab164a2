-- Each genre's regular actors, once per debut film and director.
WITH roles AS (
    SELECT DISTINCT attr_value AS genre, personid AS actorid, movieid, person_name AS actor,
           movietitle AS film, try_cast(regexp_extract(year_text, '^[0-9]{4}') AS INT) AS year
    FROM credits c
    JOIN people USING (personid)
    JOIN movies USING (movieid)
    JOIN movie_attributes a USING (movieid)
    WHERE c.kind = 'actor' AND a.kind = 'genre'
), careers AS (
    SELECT *, count(*) OVER career AS num, min(year) OVER career AS debut
    FROM roles WINDOW career AS (PARTITION BY genre, actorid)
), directors AS (
    SELECT DISTINCT movieid, personid AS directorid, person_name AS director
    FROM credits JOIN people USING (personid) WHERE kind = 'director'
)
SELECT genre, actorid, movieid, directorid, actor, num, debut, film, director
FROM careers JOIN directors USING (movieid)
WHERE num > 4 AND year = debut
