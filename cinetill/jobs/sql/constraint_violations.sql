-- Repeated keys, missing usernames and over-long attribute values.
SELECT 'line_key' AS rule, orderid || '|' || prod_id AS key_text, count(*) AS n
FROM orderdetail GROUP BY orderid, prod_id HAVING count(*) > 1
UNION ALL
SELECT 'actor_key', personid || '|' || movieid, count(*)
FROM credits WHERE kind = 'actor' GROUP BY personid, movieid HAVING count(*) > 1
UNION ALL
SELECT 'username_key', username, count(*)
FROM customers GROUP BY username HAVING count(username) > 1
UNION ALL
SELECT 'username_null', customerid::VARCHAR, 1 FROM customers WHERE username IS NULL
UNION ALL
SELECT 'value_length', kind || '|' || attr_value, count(*)
FROM movie_attributes WHERE length(attr_value) > 32 GROUP BY kind, attr_value
