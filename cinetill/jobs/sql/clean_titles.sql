-- Titles without their last bracketed suffix, and start years.
SELECT movieid,
       regexp_extract_all(movietitle, '(?s)^(.*) \([A-Za-z0-9/]+\)$', 1)[1] AS title,
       try_cast(regexp_extract(year_text, '^[0-9]{4}') AS SMALLINT) AS year
FROM movies
