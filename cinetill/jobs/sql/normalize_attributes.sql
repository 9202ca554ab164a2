-- Movies' attributes with the ids of their values, which are numbered in text order.
SELECT kind, movieid, attr_value,
       dense_rank() OVER (PARTITION BY kind ORDER BY attr_value) AS value_id,
       min(extrainformation) FILTER (kind = 'language') AS extra_information
FROM movie_attributes
WHERE kind IN ('genre', 'language', 'country')
GROUP BY kind, movieid, attr_value
