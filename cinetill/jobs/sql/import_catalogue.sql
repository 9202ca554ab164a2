-- The cast members of every entry of the sound catalogue files.
WITH files AS (
    SELECT movieid, try_cast(catalogue AS JSON) AS document FROM movies
), field_types(path, type) AS (
    VALUES ('\$', 'OBJECT'),
           ('\$\.peliculas', 'ARRAY'),
           ('\$\.peliculas\[\d+\](\.actores\[\d+\])?', 'OBJECT'),
           ('\$\.peliculas\[\d+\]\.(id|precio|anno)', 'U?BIGINT'),
           ('\$\.peliculas\[\d+\]\.(categoria|actores)', 'ARRAY'),
           ('\$\.peliculas\[\d+\]\.(titulo|director|categoria\[\d+\])', 'VARCHAR'),
           ('\$\.peliculas\[\d+\]\.actores\[\d+\]\.(nombre|personaje)', 'VARCHAR')
), mistyped AS (
    SELECT movieid
    FROM files, json_tree(document) node, field_types field
    WHERE regexp_full_match(node.fullkey, field.path)
      AND NOT regexp_full_match(node.type, field.type || '|NULL')
), entries AS (
    SELECT movieid, unnest(list) AS entry, generate_subscripts(list, 1)::INT AS entry_no
    FROM (SELECT movieid, document -> '$.peliculas[*]' AS list
         FROM files ANTI JOIN mistyped USING (movieid))
), members AS (
    SELECT movieid, entry_no, unnest(list) AS member, generate_subscripts(list, 1)::INT AS cast_no
    FROM (SELECT movieid, entry_no, entry -> '$.actores[*]' AS list FROM entries)
)
SELECT movieid, entry_no, coalesce(cast_no, 0) AS cast_no, (entry ->> 'id')::BIGINT AS entry_id,
       entry ->> 'titulo' AS titulo, entry ->> 'director' AS director,
       (entry ->> 'precio')::BIGINT AS precio, (entry ->> 'anno')::INT AS anno,
       (entry -> 'categoria')::VARCHAR[] AS categoria,
       member ->> 'nombre' AS nombre, member ->> 'personaje' AS personaje
FROM entries LEFT JOIN members USING (movieid, entry_no)
