-- Start and end years read from the year text.
SELECT movieid, year_text,
       (CASE WHEN regexp_matches(year_text, '^[0-9]{4}') THEN year_text[:4] END)::SMALLINT
           AS start_year,
       (CASE WHEN regexp_full_match(year_text, '[0-9]{4}') THEN year_text
             WHEN regexp_full_match(year_text, '[0-9]{4}-[0-9]{4}') THEN year_text[6:]
        END)::SMALLINT AS end_year
FROM movies
