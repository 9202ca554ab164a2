WITH RECURSIVE orders(filter_order) AS (
    SELECT ''
    UNION ALL
    SELECT filter_order || letter
    FROM orders, unnest(['A', 'B', 'C', 'D', 'E']) AS letters(letter)
    WHERE NOT contains(filter_order, letter)
), steps AS (
    SELECT filter_order, step::INTEGER AS step, filter_order[step] AS letter,
           string_split(filter_order, '')[:step - 1] AS earlier
    FROM orders, range(1, 6) AS numbers(step)
    WHERE length(filter_order) = 5
), docs AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), outcomes AS (
    SELECT part,
           list_filter([
               CASE WHEN len(words) < 200 THEN 'A' END,
               CASE WHEN 100 * len(list_distinct(words)) < 50 * len(words) THEN 'B' END,
               CASE WHEN 100 * len(regexp_extract_all(body, '[A-Z]')) > 2 * length(body) THEN 'C' END,
               CASE WHEN regexp_matches(body, '[#$%&*|]') THEN 'D' END,
               CASE WHEN doc_id > min(doc_id) OVER (PARTITION BY body) THEN 'E' END
           ], lambda letter: letter IS NOT NULL) AS failed,
           doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS good,
           doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS toxic
    FROM docs
), fates AS (
    SELECT *, list_contains(failed, letter) AS fails, list_has_any(failed, earlier) AS gone
    FROM (SELECT *, count(*) AS n FROM outcomes GROUP BY ALL), steps
), counts AS (
    SELECT part, filter_order, step, letter,
           sum(if(NOT fails AND NOT gone, n, 0))::BIGINT AS kept,
           sum(if(fails AND NOT gone, n, 0))::BIGINT AS removed,
           sum(if(fails AND gone, n, 0))::BIGINT AS redundant,
           sum(if(failed = [letter], n, 0))::BIGINT AS unique_fails,
           sum(if(fails AND NOT gone AND good, n, 0))::BIGINT AS good_lost,
           sum(if(fails AND NOT gone AND toxic, n, 0))::BIGINT AS toxic_lost
    FROM fates
    GROUP BY ALL
)
SELECT * EXCLUDE (letter), (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley
FROM counts
