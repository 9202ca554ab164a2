-- For each genre, language and country: its movies, its hits of one search, and its top actors.
WITH links AS (
    SELECT DISTINCT kind, attr_value, movieid
    FROM movie_attributes SEMI JOIN movies USING (movieid)
    WHERE kind IN ('genre', 'language', 'country')
), found AS (
    SELECT DISTINCT movieid, true AS hit
    FROM movies JOIN links USING (movieid)
    WHERE contains(lower(movietitle), 'lord') AND kind = 'genre'
      AND attr_value IN ('Fantasy', 'Drama')
), regulars AS (
    SELECT l.kind, attr_value, personid, count(DISTINCT movieid) AS num
    FROM links l JOIN credits c USING (movieid) JOIN people USING (personid)
    WHERE c.kind = 'actor' GROUP BY ALL HAVING num > 4
), casts AS (
    SELECT kind, attr_value, count(*) AS top_actors, max(num) AS lead_num,
           first(personid ORDER BY num DESC, personid) AS lead_actorid
    FROM regulars GROUP BY ALL
), sizes AS (
    SELECT kind, attr_value, count(*) AS movie_count, count(hit) AS hits
    FROM links LEFT JOIN found USING (movieid) GROUP BY ALL
)
SELECT kind, attr_value, movie_count, hits, coalesce(top_actors, 0) AS top_actors,
       lead_actorid, lead_num
FROM sizes LEFT JOIN casts USING (kind, attr_value)
