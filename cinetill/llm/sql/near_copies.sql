WITH RECURSIVE texts AS MATERIALIZED (
    SELECT row_number() OVER () AS id, doc_id,
           regexp_extract_all(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS MATERIALIZED (
    SELECT DISTINCT id,
           unnest(list_transform(range(1, greatest(len(words) - 3, 2)),
                                 lambda i: array_to_string(words[i:i + 4], ' '))) AS shingle
    FROM texts
    WHERE len(words) > 0
), sizes AS (
    SELECT id, count(*) AS n_shingles FROM shingles GROUP BY id
), links AS MATERIALIZED (
    SELECT one, other
    FROM (SELECT a.id AS one, b.id AS other, count(*) AS shared
          FROM shingles a JOIN shingles b USING (shingle)
          GROUP BY ALL)
    JOIN sizes a ON a.id = one
    JOIN sizes b ON b.id = other
    WHERE 100 * shared >= 75 * (a.n_shingles + b.n_shingles - shared)
), reached(id, reached_id) AS (
    SELECT id, doc_id FROM texts
    UNION
    SELECT other, reached_id FROM reached JOIN links ON one = id
)
SELECT doc_id,
       coalesce(n_shingles, 0) AS n_shingles,
       min(reached_id) AS component_id,
       doc_id IS NOT DISTINCT FROM min(reached_id) AS kept
FROM texts JOIN reached USING (id) LEFT JOIN sizes USING (id)
GROUP BY id, doc_id, n_shingles
