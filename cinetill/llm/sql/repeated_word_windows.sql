WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS id, doc_id,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT id, place, word,
           CASE WHEN count(*) OVER ahead = 35 THEN string_agg(word, ' ') OVER ahead END AS passage
    FROM words
    WINDOW ahead AS (PARTITION BY id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
), counted AS (
    SELECT id, place, word, count(passage) OVER (PARTITION BY passage) > 1 AS repeats FROM windows
), marked AS (
    SELECT id, place, word,
           bool_or(repeats) OVER (PARTITION BY id ORDER BY place ROWS 34 PRECEDING) AS removed
    FROM counted
)
SELECT doc_id,
       count(word) AS n_words,
       count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), ''))
           AS kept_sha256
FROM texts LEFT JOIN marked USING (id)
GROUP BY id, doc_id
