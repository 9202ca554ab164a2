-- The least number of shared casts between the busiest actor and each actor.
WITH RECURSIVE casts AS (
    SELECT DISTINCT personid, movieid FROM credits WHERE kind = 'actor'
), reached(personid, distance) USING KEY (personid) AS (
    (SELECT personid, 0 FROM casts GROUP BY personid ORDER BY count(*) DESC, personid LIMIT 1)
    UNION ALL
    SELECT DISTINCT b.personid, r.distance + 1
    FROM reached r JOIN casts a USING (personid) JOIN casts b USING (movieid)
    WHERE b.personid NOT IN (SELECT personid FROM recurring.reached)
)
SELECT personid, distance
FROM (SELECT DISTINCT personid FROM casts) LEFT JOIN reached USING (personid)
